SELECT * FROM parties
