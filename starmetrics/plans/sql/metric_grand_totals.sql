SELECT {all_measures} FROM star_rows
