-- Rule segment from the latest three current-activity rows.
-- include segments
SELECT * FROM segments
