-- with snapshot_feed as dose_feed
-- with loaded_cells
-- Every value of the tables that the snapshot files give.
SELECT * FROM loaded_cells
