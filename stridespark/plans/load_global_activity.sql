-- The warehouse placeholder table after one load: exactly the staged rows.
SELECT test_1, test_2 FROM global_activity
