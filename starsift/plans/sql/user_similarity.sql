WITH train AS ${train_cells}
SELECT * FROM ${user_cosines}
