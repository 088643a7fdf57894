SELECT sentiment, word || ' ' || next_word AS phrase, n, expected, score FROM ${cloud_phrases} WHERE n > expected
