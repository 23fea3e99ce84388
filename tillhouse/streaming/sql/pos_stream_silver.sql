${parse_pos}
