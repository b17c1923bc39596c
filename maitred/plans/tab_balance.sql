-- Tab 1 with its stored total.
SELECT tab_id, table_id, lounge_id, total_sum FROM tab WHERE tab_id = 1
