SELECT page_id, load_id, page_offset, verdict, records, load_failed FROM read_generation_pages
