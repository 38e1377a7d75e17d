-- uses: checked_rows
WITH stages AS (
    SELECT stage_no, stage, (SELECT count(*) FROM checked_rows WHERE failed_rule = stage) AS rows_dropped
    FROM (VALUES (1, 'null_critical'), (2, 'bad_goals'), (3, 'bad_date')) rules(stage_no, stage)
), remaining AS (
    SELECT *, ((SELECT count(*) FROM raw_matches) - sum(rows_dropped) OVER (ORDER BY stage_no))::BIGINT AS rows_after
    FROM stages
)
SELECT stage_no, stage, rows_after + rows_dropped AS rows_before, rows_dropped, rows_after FROM remaining
