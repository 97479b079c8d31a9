-- read_price_pages := read_generation_pages
-- ingest_prices := ingest_generation
SELECT * FROM price_load_audit
