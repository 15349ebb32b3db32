WITH cells AS (
    SELECT url_category_id, 'disease_category' AS level, disease_category AS cell FROM url_categories
    UNION ALL SELECT url_category_id, 'disease', disease FROM url_categories
), lists AS (
    SELECT *, string_split(replace(cell, chr(10), ''), ',') AS raw_pieces FROM cells
), pieces AS (
    SELECT url_category_id, level, generate_subscripts(raw_pieces, 1) AS place,
        regexp_replace(unnest(raw_pieces), '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS piece
    FROM lists
)
SELECT url_category_id, level,
    (row_number() OVER (PARTITION BY url_category_id, level ORDER BY place) - 1)::INTEGER AS piece_no,
    array_to_string([
        CASE WHEN i > 1 AND regexp_matches(piece[i - 1], '\pL') THEN lower(piece[i]) ELSE upper(piece[i]) END
        FOR i IN generate_series(1, length(piece))], '') AS name
FROM pieces WHERE piece <> ''
