-- The prepared features with clamped delivery days as target.
-- uses: prepare_late_dataset, winsorize_target
SELECT prepare_late_dataset.* EXCLUDE (target), days_middle75 AS target
FROM prepare_late_dataset JOIN winsorize_target USING (order_id)
