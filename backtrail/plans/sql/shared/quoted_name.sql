if(regexp_full_match(name, '[A-Za-z_][A-Za-z0-9_]*'), name, '[' || replace(name, ']', ']]') || ']')
