-- raw_generation := generation_updates
SELECT * FROM typed_generation
