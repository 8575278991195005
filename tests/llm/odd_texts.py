"""Odd texts that every corpus job has to take."""

ODD_TEXTS = [None, "", " \n\t ", "\n\n\n", "é", "word", "a\x00b", "  x", "🙂 🙂", "12 34", "same text here", "same text here"]
