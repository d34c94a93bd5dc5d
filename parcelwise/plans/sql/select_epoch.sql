-- Early stopping replayed on each logged run.
WITH epochs AS (
    SELECT run_name, generate_subscripts(val_losses, 1)::INT AS epoch,
           nullif(unnest(train_losses), 'NaN') AS train_loss, nullif(unnest(val_losses), 'NaN') AS val_loss
    FROM model_runs),
stops AS (
    SELECT run_name, max(epoch) AS n_epochs,
           coalesce(min(epoch) FILTER (streak = 3), max(epoch)) AS stop_epoch,
           max(streak) = 3 AS rule_fired
    FROM (SELECT *, count(*) FILTER (val_loss > train_loss)
                        OVER (PARTITION BY run_name ORDER BY epoch ROWS 2 PRECEDING) AS streak
          FROM epochs)
    GROUP BY run_name)
SELECT stops.*, epoch AS best_epoch, val_loss AS best_val_loss
FROM stops
LEFT JOIN epochs ON epochs.run_name = stops.run_name AND epoch <= stop_epoch AND val_loss < 'inf'
QUALIFY row_number() OVER (PARTITION BY stops.run_name ORDER BY val_loss, epoch) = 1
