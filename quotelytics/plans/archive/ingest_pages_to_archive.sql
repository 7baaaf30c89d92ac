-- Archive the landed responses as de-duplicated CSV snapshots, and read them back.
SELECT * EXCLUDE (page, item_no) FROM @round_snapshots
