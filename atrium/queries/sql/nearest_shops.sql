SELECT * FROM neighbours
