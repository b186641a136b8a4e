SELECT * FROM ({history}) h
WHERE (shift_kind = 0 AND checkpoint = '17-00') OR (shift_kind = 1 AND checkpoint = '03-00')
