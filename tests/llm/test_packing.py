import os
import random
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from trendweave.llm.packing import WordTokenizer, pack_documents, packing_patterns

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_give_the_ids_of_whole_texts():
    whole, words = Tokenizer.from_file(FILE), WordTokenizer(Path(FILE).read_text(encoding="utf-8"), most_words=50)
    random.seed(1)
    signs = "aZ09'sTtÀß×÷éÉİΣσς \x1c\x85\xa0　é#$%  \t\x00\x7f日本ﬁ½²'reLL_<|"
    for _ in range(3000):
        text = "".join(random.choices(signs, k=random.randint(0, 14))) + random.choice(["", "<|endoftext|>x", "<|ENDOFTEXT|>", " don't I'M"])
        assert words.encode(text.encode()) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def test_patterns_place_every_piece():
    random.seed(3)
    lengths = {}
    for _ in range(20_000):
        length = random.choice([random.randint(1, 512), 512, 300])
        lengths[length] = lengths.get(length, 0) + 1
    placed, sequences = {}, 0
    for count, pattern in packing_patterns(lengths, 512):
        assert count > 0 and sum(pattern) <= 512
        sequences += count
        for length in pattern:
            placed[length] = placed.get(length, 0) + count
    assert placed == lengths
    assert sequences * 512 <= 1.25 * sum(k * n for k, n in lengths.items())


def test_pieces_rebuild_every_document(documents):
    texts = ["Some words.", None, "", "very long " * 4000, *(f"text {k} " * (k % 700) for k in range(200))]
    found = pack_documents(documents([*texts, (3, "same id", "a"), (3, "same id", "a")])).collect()
    whole = Tokenizer.from_file(FILE)
    pieces = {}
    for row in found:
        pieces.setdefault(row.doc_id, []).append(row)
    for key, text in enumerate(texts):
        if key != 3:
            own = sorted(pieces[key], key=lambda r: r.start)
            assert b"".join(bytes(r.ids) for r in own) == np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
            assert [r.start for r in own] == list(np.cumsum([0, *(r.length for r in own[:-1])]))
    sequences = {}
    for row in found:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_empty_table(documents):
    assert pack_documents(documents([])).count() == 0
