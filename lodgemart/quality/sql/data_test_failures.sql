SELECT model, column_name, test, value, row_count FROM tested_values WHERE failures > 0
