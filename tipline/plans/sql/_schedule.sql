-- shared: the six checkpoints (period, position, label, minutes after the business date, target)
SELECT * FROM (VALUES ('day', 1, '10-00', 600, 200), ('day', 2, '14-00', 840, 350),
                      ('day', 3, '17-00', 1020, 750), ('night', 1, '21-00', 1260, 200),
                      ('night', 2, '00-20', 1460, 350), ('night', 3, '03-00', 1620, 750))
       AS t(period, position, checkpoint, mins, target)
