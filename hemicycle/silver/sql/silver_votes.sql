SELECT * FROM votes
