SELECT * FROM dim_part
