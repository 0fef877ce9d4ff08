SELECT * FROM ${build_lookup_table}
