-- Well-formed lines. Cut at its quotes, a line has ids at the even places from the fourth on.
WITH cut AS (
    SELECT line_no, product, strptime(run_day, '%Y%m%d')::DATE AS run_date,
           string_split(line, '''') AS parts
    FROM snapshot_lines
    WHERE regexp_full_match(
        trim(line, ' ' || chr(9)),
        replace('\(''[^''\\]+'', \[(PAIR(, PAIR)*)?\]\)',
                'PAIR', '\(''[^''\\]+'', -?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\)'))
), parsed AS (
    SELECT line_no, product, run_date, parts[2] AS store_key,
           [parts[i] FOR i IN range(4, len(parts), 2)] AS ids,
           [TRY_CAST(split_part(parts[i + 1], ')', 1)[3:] AS DOUBLE)
            FOR i IN range(4, len(parts), 2)] AS scores
    FROM cut
)
SELECT * FROM parsed WHERE len([s FOR s IN scores IF isfinite(s)]) = len(ids)
