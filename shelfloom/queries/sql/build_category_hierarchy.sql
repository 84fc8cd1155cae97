WITH {{with_loaded_dump}}
SELECT * FROM loaded_hierarchy
