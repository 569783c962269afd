import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from delaycast.llm.token_files import Encoder, token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_join_to_the_ids_of_whole_texts():
    plain, encoder, rng = Tokenizer.from_file(FILE), Encoder(FILE), random.Random(5)
    parts = ["tea", "It's", " ", "  ", "\n", "\t", "42", "é", "ß!", " ", "'ll", "...", "日本", "🙂", "a" * 300, "\r\n", " "]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(12))) for _ in range(1500)]
    for first in range(0, len(texts), 100):
        for text, ids in zip(texts[first:first + 100], encoder.encode(texts[first:first + 100]), strict=True):
            assert np.frombuffer(ids, encoder.kind).tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_return_every_document_in_order(spark, documents):
    rng, plain = random.Random(2), Tokenizer.from_file(FILE)
    texts = [None, "", " ", "word " * 20000] + [" ".join(rng.choice(["tea", "Haus", "été", "x1"]) for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = token_files(documents(texts).repartition(5), FILE).orderBy("doc_id").collect()
    start = 0
    for text, row in zip(texts, rows, strict=True):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files(documents([]), FILE).count() == 0
