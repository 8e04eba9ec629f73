SELECT *, moves / sum(moves) OVER (PARTITION BY from_product) AS share FROM product_moves
