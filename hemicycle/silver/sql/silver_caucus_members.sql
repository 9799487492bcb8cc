SELECT * FROM memberships
