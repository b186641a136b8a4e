-- shared: one tick a minute over the replayed period
SELECT UNNEST(generate_series({replay_start}, {replay_end}, INTERVAL 1 MINUTE)) AS tick
