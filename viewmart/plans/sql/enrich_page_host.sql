SELECT id, current_url, page_host FROM archived
