import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from rows import no_documents, odd_documents
from tokenizers import Tokenizer

from fraudmart.llm.packing import pack, plan_sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_is_packed_once(spark):
    library = Tokenizer.from_file(PATH)
    docs = odd_documents(spark, [f"text {'of words ' * (i % 37)}" for i in range(300)] + ["same"] * 40).repartition(5)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(docs, PATH, size=64).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [0]
        cuts = [ids[i : i + 64] for i in range(0, len(ids), 64)]
        found = sorted(pieces[row.doc_id], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in found] == [
            (i, 64 * i, len(c), zlib.crc32(np.array(c, "<u4").tobytes())) for i, c in enumerate(cuts)
        ]
    for slots in sequences.values():
        end = 0
        for offset, length in sorted(slots):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(r.length for rows in pieces.values() for r in rows)
    assert len(sequences) <= -(-total // 64) * 1.01 + 1


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_all_pieces_close_to_the_bound(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.integers(1, 129, 5000) if seed % 2 else rng.geometric(0.03, 5000), 128)
    histogram = np.bincount(lengths, minlength=129)
    placed = np.zeros(129, int)
    plan = plan_sequences(histogram)
    for pattern, repeats in plan:
        assert sum(pattern) <= 128 and repeats > 0
        np.add.at(placed, list(pattern), repeats)
    assert (placed == histogram).all()
    assert sum(r for _, r in plan) <= lengths.sum() / 128 * 1.02 + 1


def test_no_pieces(spark):
    assert plan_sequences(np.zeros(9, int)) == []
    assert pack(no_documents(spark), PATH).count() == 0
