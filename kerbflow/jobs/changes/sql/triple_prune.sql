SELECT s, p, o
FROM material_triple
WHERE (starts_with(s, 'PLASTIC') AND length(s) > 7) IS NOT TRUE
