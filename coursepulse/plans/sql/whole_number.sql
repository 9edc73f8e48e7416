'^ *[+-]?[0-9]+ *$'
