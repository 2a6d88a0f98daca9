"""Token alignment against a byte-by-byte version in plain Python."""

import collections
import hashlib
import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fieldledger.llm.alignment import token_alignment
from fieldledger.llm.tokens import LONG_SPACE, BytePairs


def ends_of(tokens):
    at, out = 0, []
    for token in tokens:
        at += len(token)
        out.append(at)
    return out


@pytest.fixture(scope="module")
def encoders():
    folder = os.environ["TOKENIZER_DIR"]
    pairs = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pairs.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # The byte-level alphabet: printable bytes stand for themselves, the others for the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    alphabet = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}

    def first(text):
        ids = pairs.encode(f" {text}", add_special_tokens=False).ids
        return [(i, bytes(alphabet[c] for c in pairs.id_to_token(i))) for i in ids]

    def second(text):
        return [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]

    return first, second


def plain_alignment(texts, first, second):
    """Expected columns of each text, from comparing every token with every other."""
    tokens, links, count = [], [], collections.Counter()
    for text in texts:
        a, b = (first(text), second(text)) if text else ([], [])
        spelled = f" {text}".encode()
        if any(b"".join(t for _, t in side) != spelled for side in (a, b)):
            a, b = [], []
        tokens.append((a, b))
        spans = [[(e - len(t), e, i) for (i, t), e in zip(side, ends_of([t for _, t in side]))] for side in (a, b)]
        links.append([(i, j) for s, e, i in spans[0] for u, v, j in spans[1] if s < v and u < e])
        count.update(links[-1])
    most = collections.Counter()
    for (_, j), n in count.items():
        most[j] = max(most[j], n)
    out = []
    for (a, b), linked in zip(tokens, links):
        ends_a, ends_b = ends_of([t for _, t in a]), ends_of([t for _, t in b])
        groups, last = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            sides = [",".join(str(i) for (i, _), e in zip(side, ends) if last < e <= end) for side, ends in ((a, ends_a), (b, ends_b))]
            groups.append("|".join(sides))
            last = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        out.append((len(a), len(b), len(groups), len(linked), sum(count[p] == most[p[1]] for p in linked), sum(count[p] for p in linked), digest))
    return out


def test_alignment_equals_the_plain_version(corpus, documents, encoders):
    # Odd texts, made up for the test.
    odd = ["", None, " ", "\n\n", "a", "<|endoftext|> and <s> </s> <unk> <0x41>", "▁ under ▁", "naïve 🌾🌾 café 東京", "tab\tand\x00null", "x" * 3000, "  two  spaces  ", "a", "a"]
    texts = odd + [r.text[:600] for r in corpus.orderBy("doc_id").limit(20).collect()]
    want = plain_alignment(texts, *encoders)
    got = token_alignment(documents(dict(enumerate(texts)))).collect()
    assert {r.doc_id: tuple(r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")) for r in got} == dict(enumerate(want))
    assert len(got) == len(texts) and sum(w[0] == 0 for w in want) >= 3


def test_alignment_of_repeated_rows_nameless_rows_and_nothing(documents):
    docs = documents([(None, "corn", None, None), (1, "corn", None, None), (1, "corn", None, None)])
    got = token_alignment(docs).collect()
    assert sorted((r.doc_id is None, r.n_groups > 0) for r in got) == [(False, True), (False, True), (True, True)]
    assert len({r.count_sum for r in got}) == 1
    assert token_alignment(docs.where("false")).count() == 0


def test_very_long_white_space_is_encoded_by_the_same_vocabulary(encoders):
    pairs = BytePairs(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), special=False)
    short, long = (pairs.encode("corn" + " " * n + "soy").tolist() for n in (LONG_SPACE // 2, 3_000_000))
    assert long[:1] == short[:1] and long[-2:] == short[-2:] and len(set(long)) == len(set(short))
