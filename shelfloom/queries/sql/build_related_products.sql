WITH {{with_loaded_dump}}
SELECT product1_asin, product2_asin FROM loaded_pairs
