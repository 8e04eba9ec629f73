SELECT id, page_host, domain FROM archived
