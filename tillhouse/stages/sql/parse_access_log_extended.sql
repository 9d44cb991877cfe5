SELECT * EXCLUDE (layout) FROM published_lines WHERE layout = 'extended'
