-- The valid trips of a delivery with the keys of its own star.
WITH delivered AS {{valid_trips $1}}
SELECT * FROM {{with_keys delivered}}
