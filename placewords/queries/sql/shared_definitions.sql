-- Definitions that precede every statement in this folder.
-- Grid arithmetic is done in whole millionths, which is exact for up to six decimal places.
WITH RECURSIVE
dropped_words AS (SELECT list(word) || [''] AS words FROM stop_words),

-- The three fields of each raw CSV line.
csv_fields AS (
    SELECT *, regexp_extract(
        line,
        '^("(?:[^"]|"")*"|[^",][^,]*|),("(?:[^"]|"")*"|[^",][^,]*|),("(?:[^"]|"")*|[^,]*)',
        ['x', 'y', 'payload']) AS field
    FROM (SELECT 'corpus' AS origin, * FROM corpus_lines UNION ALL SELECT 'urls', * FROM url_lines)
),
csv_records AS (
    SELECT origin, line_id, file_name,
        [try_cast(regexp_extract(
            trim(number, '"'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS double)
            FOR number IN [field.x, field.y]] AS position,
        CASE
            WHEN origin = 'corpus' AND line IN ('x,y,text', 'x,y,document') THEN 'header'
            WHEN NOT starts_with(line, field.x || ',' || field.y || ',') THEN 'short'
            WHEN isfinite(position[1]) AND isfinite(position[2]) THEN 'ok'
            ELSE 'bad_coordinate'
        END AS verdict,
        if(verdict = 'ok', position[1], NULL) AS x,
        if(verdict = 'ok', position[2], NULL) AS y,
        CASE
            WHEN verdict <> 'ok' THEN NULL
            WHEN starts_with(field.payload, '"') THEN replace(field.payload[2:], '""', '"')
            ELSE field.payload
        END AS payload
    FROM csv_fields
),

-- Single visits, from the visit log and from raw URL lines.
url_entries AS (
    SELECT *, list_filter(
        [regexp_replace(entry, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
            FOR entry IN string_split(regexp_replace(urls, '[{}]', '', 'g'), '|')],
        lambda entry: entry <> '') AS entries
    FROM (
        SELECT DISTINCT * FROM geo_urls
        UNION ALL BY NAME
        SELECT line_id, x, y, payload AS urls FROM csv_records WHERE origin = 'urls'
    )
),
all_visits AS (
    SELECT * EXCLUDE (urls, entries),
        generate_subscripts(entries, 1) - 1 AS url_pos, unnest(entries) AS url
    FROM url_entries
),
visits AS (SELECT * FROM all_visits WHERE record_id IS NOT NULL),

-- Page texts. Only common entities are decoded here, the ampersand last.
entities AS (
    SELECT [
        ['&copy;', '©'], ['&middot;', '·'], ['&agrave;', 'à'], ['&uuml;', 'ü'], ['&euro;', '€'],
        ['&hellip;', '…'], ['&nbsp;', chr(160)], ['&quot;', '"'], ['&lt;', '<'], ['&gt;', '>'],
        ['&#39;', chr(39)], ['&#233;', chr(233)], ['&#xF6;', chr(246)], ['&#128578;', chr(128578)],
        ['&amp;', '&']] AS pairs
),
fetches AS (
    SELECT fetch_id, url, fetched_at, status, content_type, html,
        coalesce(status = 200 AND contains(content_type, 'text/html'), false) AS usable,
        [left(coalesce(replace(array_to_string(list_filter(
            [regexp_replace(piece, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
                FOR piece IN regexp_split_to_array(
                    list_reduce(pairs, lambda text, pair: [replace(text[1], pair[1], pair[2])], [
                        regexp_replace(
                            if(usable, html, NULL),
                            '(?is)<script.*?</script>|<style.*?</style>|<!--.*?-->'
                                || '|<[a-z/!](?:"[^"]*"|[^>"])*>',
                            gap[1], 'g')])[1],
                    '[\n\r\x{2028}\x{2029}]|  ')],
            lambda piece: piece <> ''), chr(10)), chr(10), gap[2]), ''), 131072)
            FOR gap IN [['', ''], [chr(10), ' ']]] AS texts,
        texts[1] AS glued_text,
        texts[2] AS spaced_text
    FROM http_responses, entities
),
pages AS (
    SELECT * FROM fetches
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
),

-- The terms of the stored documents.
documents_with_terms AS (
    SELECT geo_documents.*, list_filter(
        string_split(lower(regexp_replace(coalesce(text, ''), '[^A-Za-z0-9 |'']', '', 'g')), ' '),
        lambda term: NOT list_contains(words, term)) AS terms
    FROM geo_documents, dropped_words
),

-- The cell of every position on the map, for each cell side in use.
map_cells AS (
    SELECT side, x, y,
        greatest(((1e8 - y * 1e6)::bigint - 1) // (side * 1e6)::bigint, 0) * (100 / side)::bigint
            + greatest(((x * 1e6)::bigint - 1) // (side * 1e6)::bigint, 0) AS cell_id
    FROM (
        SELECT x, y, unnest([2.5, 3.125, 6.25, 10, 12.5, 25, 50, 100]) AS side
        FROM (SELECT x, y FROM geo_documents UNION SELECT x, y FROM geo_urls)
        WHERE x BETWEEN 0 AND 100 AND y BETWEEN 0 AND 100
    )
),
placed AS (SELECT * FROM documents_with_terms JOIN map_cells USING (x, y)),
occurrences AS (SELECT side, cell_id, doc_id, seen_at, unnest(terms) AS term FROM placed),
cell_counts AS (
    SELECT side, cell_id, term, count(*) AS term_count, count(DISTINCT doc_id) AS doc_count,
        (sum(count(*)) OVER (PARTITION BY side, cell_id))::bigint AS cell_terms,
        row_number() OVER (PARTITION BY side, cell_id ORDER BY count(*) DESC, term) AS term_rank
    FROM occurrences GROUP BY side, cell_id, term
),

-- Requests and runs with their verdicts, grids and cells.
arguments AS (
    SELECT *,
        CASE
            WHEN dataset_id IS NULL OR k IS NULL
                OR NOT coalesce(isfinite(tlx + tly + brx + bry + step), false) THEN 'missing'
            WHEN tlx >= brx OR bry >= tly THEN 'bad_area'
            WHEN step <= 0 THEN 'bad_step'
            WHEN k < 1 THEN 'bad_k'
            ELSE 'ok'
        END AS verdict,
        (if(verdict = 'ok', least(step, brx - tlx, tly - bry), NULL) * 1e6)::bigint AS side,
        try_cast((brx - tlx) * 1e6 AS bigint) // side AS n_cols,
        try_cast((tly - bry) * 1e6 AS bigint) // side AS n_rows
    FROM (SELECT * FROM area_requests UNION ALL BY NAME SELECT * FROM computed_regions)
),
requests AS (SELECT * EXCLUDE run_id FROM arguments WHERE verdict = 'ok' AND run_id IS NULL),
runs AS (SELECT * EXCLUDE request_id FROM arguments WHERE verdict = 'ok' AND request_id IS NULL),
grid_cells AS (
    SELECT request_id, run_id, dataset_id, k, recomputation, cell_id,
        cell_id // n_cols AS cell_row, cell_id % n_cols AS cell_col,
        ((area.tlx * 1e6)::bigint + cell_col * side) / 1e6 AS tlx,
        ((area.tly * 1e6)::bigint - cell_row * side) / 1e6 AS tly,
        ((area.tlx * 1e6)::bigint + (cell_col + 1) * side) / 1e6 AS brx,
        ((area.tly * 1e6)::bigint - (cell_row + 1) * side) / 1e6 AS bry,
        cell_col = 0 AS owns_left, cell_row = 0 AS owns_top
    FROM (SELECT *, unnest(range(n_cols * n_rows)) AS cell_id FROM arguments) AS area
),
common_areas AS (
    SELECT request_id, run_id, run.started_at,
        greatest(ask.tlx, run.tlx) AS tlx, least(ask.tly, run.tly) AS tly,
        least(ask.brx, run.brx) AS brx, greatest(ask.bry, run.bry) AS bry,
        (run.brx - run.tlx) * (run.tly - run.bry) AS run_area,
        (ask.brx - ask.tlx) * (ask.tly - ask.bry) AS request_area
    FROM requests AS ask JOIN runs AS run USING (dataset_id, k)
    WHERE ask.tlx < run.brx AND run.tlx < ask.brx AND ask.bry < run.tly AND run.bry < ask.tly
),

-- Saved cells and models.
entries AS (
    SELECT *, coalesce([t.label FOR t IN list_sort(topics) IF t.label IS NOT NULL], []) AS labels
    FROM computed_cells
),
saved_cells AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (
        PARTITION BY run_id, cell_id ORDER BY saved_at DESC, entry_id DESC) = 1
),
distinct_cells AS (
    SELECT *, count(DISTINCT entry_id) OVER same_cell AS n_versions FROM entries
    WINDOW same_cell AS (PARTITION BY dataset_id, k, tlx, tly, brx, bry, owns_left, owns_top)
    QUALIFY row_number() OVER (same_cell ORDER BY saved_at DESC, entry_id DESC) = 1
),
saved_topics AS (SELECT model_id, vocabulary, unnest(topics, max_depth := 2) FROM saved_models),
topic_weights AS (
    SELECT *, row_number() OVER (
        PARTITION BY model_id, topic_id ORDER BY weight DESC, term_id) AS term_rank
    FROM (
        SELECT model_id, topic_id, generate_subscripts(weights, 1) - 1 AS term_id,
            unnest(vocabulary) AS term, unnest(weights) AS weight
        FROM saved_topics
    )
    WHERE term IS NOT NULL AND NOT isnan(weight)
),
model_documents AS (
    SELECT model_id, doc_id, terms FROM saved_models JOIN documents_with_terms USING (dataset_id)
    WHERE x BETWEEN tlx AND brx AND y BETWEEN bry AND tly AND len(terms) > 0
)
