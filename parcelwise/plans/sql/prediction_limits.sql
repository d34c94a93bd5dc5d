-- The range each stored model's predictions are clamped to; open unless it has both bounds.
SELECT run_name,
       if(clip_low + clip_high IS NULL, '-inf'::DOUBLE, clip_low) AS shortest,
       if(clip_low + clip_high IS NULL, 'inf'::DOUBLE, clip_high) AS longest
FROM model_runs
