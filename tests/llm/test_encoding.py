import os
import random

from rows import ODD_TEXTS, documents
from sentencepiece import SentencePieceProcessor

from churnscope.llm.piece_encoding import Lattice, decode_pieces, encode_pieces, load_vocabulary


def test_pieces_equal_the_library(spark):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(1)
    letters = ["".join(rng.choice(chars) for _ in range(900)) for chars in ("abeth \n", "etaoinshr", "日本x ")]
    texts = ODD_TEXTS + letters + ["a  b", "   lead", "trail   ", "internationalization" * 20]
    vocabulary = load_vocabulary(spark)
    for chunk in (50_000, 97):
        encoded = encode_pieces(documents(spark, texts), vocabulary, chunk)
        found = {r.doc_id: r for r in decode_pieces(encoded, vocabulary).collect()}
        for doc_id, text in enumerate(texts):
            assert found[doc_id].pieces == (None if text is None else library.encode(text))
            assert found[doc_id].text == (None if text is None else text.replace("▁", " "))


def test_few_pieces_are_tried_at_a_place(spark):
    lattice = Lattice(*load_vocabulary(spark).value)
    assert lattice.starts["▁int"][-4:] == ("▁int", "▁in", "▁i", "▁") and "▁international" in lattice.starts["▁int"]
    # Letters that no longer piece starts with leave only their own beginnings.
    assert lattice.starts["thxq"] == ("th", "t") and lattice.starts["日"] == ("日",)
