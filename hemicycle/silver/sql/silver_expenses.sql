SELECT * EXCLUDE (seq, data_texto) FROM expenses
