"""Token ids of packed documents."""

import base64
import json
import random
from collections import defaultdict

import numpy as np

from cumulus.llm.packing import pack


def test_added_tokens_in_a_text_get_their_own_id(spark, scratch):
    """The vocabulary is made up for the test: every byte is a token, and one token is added."""
    with open(f"{scratch}/ranks", "wb") as file:
        file.writelines(base64.b64encode(bytes([i])) + b" %d\n" % i for i in range(256))
    with open(f"{scratch}/tokenizer.json", "w") as file:
        json.dump({"added_tokens": [{"id": 256, "content": "<|endoftext|>"}]}, file)
    docs = spark.createDataFrame([(1, "a <|endoftext|> b")], "doc_id long, text string")
    pieces = pack(docs, f"{scratch}/ranks", added_file=f"{scratch}/tokenizer.json").orderBy("start").collect()
    ids = np.concatenate([np.frombuffer(piece.tokens, "<u4") for piece in pieces])
    assert ids.tolist() == [*b"a ", 256, *b" b", 0]
    assert {piece.doc_tokens for piece in pieces} == {6}


def test_every_token_lies_in_one_piece_and_sequences_have_no_gaps(spark, scratch):
    """Texts and vocabulary are made up for the test: every byte is a token."""
    with open(f"{scratch}/ranks", "wb") as file:
        file.writelines(base64.b64encode(bytes([i])) + b" %d\n" % i for i in range(256))
    with open(f"{scratch}/tokenizer.json", "w") as file:
        json.dump({"added_tokens": []}, file)
    rng = random.Random(6)
    texts = {i: "".join(rng.choice("abcdé ") for _ in range(rng.choice((0, 1, 5, 90, 700, 1023, 1024, 5000)))) for i in range(300)} | {300: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    pieces = pack(docs, f"{scratch}/ranks", added_file=f"{scratch}/tokenizer.json").collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        found[piece.doc_id].append((piece.start, np.frombuffer(piece.tokens, "<u4").tolist()))
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        assert piece.length == len(piece.tokens) // 4 > 0
    for i, text in texts.items():
        assert [token for _, part in sorted(found[i]) for token in part] == [*(text or "").encode(), 0]
        assert [start for start, _ in sorted(found[i])] == [0, *np.cumsum([len(part) for _, part in sorted(found[i])])[:-1]]
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
