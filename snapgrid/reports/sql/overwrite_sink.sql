SELECT * FROM valuations
