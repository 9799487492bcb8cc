SELECT * FROM bodies
