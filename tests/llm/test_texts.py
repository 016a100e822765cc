"""Operators on texts, compared with plain Python and with the tokenizer libraries."""

from __future__ import annotations

import os

import plain
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tablesmith.llm import licenses, personal_data, quality_rules, sentencepiece_bpe, token_counts
from tablesmith.llm.jobs import tokenizer_file

#: Made-up personal data, right and wrong, alone and side by side.
PRIVATE_TEXTS = [
    "mail a.b+c@example.com, x@y and x@y.z.w; a@b.c%d@e.f", "at 10.0.0.1 or 300.1.1.1 or 1.2.3.4.5.6.7.8 or 0001.2.3.255",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112 and 4111111111111111 12", "call +1 (555) 010-9999 or +44 20 7946 0958 12345 6789",
    "+1+2 555 010 99 99", 'token = "' + "0123456789abcdef" * 2 + '"', "٣٤٥ 1.2.3.4 é 10.1.1.1", "5" * 40000, "a" * 40000 + "@" + "b" * 40000 + ".c",
]
LICENSE_TEXTS = [
    "Apache License", "the MIT-License, (mit license); MITlicense", "CC-BY 4.0 and cc by", "GNU\nGeneral   Public license v3",
    "x Licensed under the Apache License, Version 2.0 (the License)\nnext", "émit license", "mit license mit license", "Licensed under CC BY-NC 4.0",
]


def table(spark, texts):
    """Texts by number, with an extra column named like an output."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string").repartition(3)


def by_id(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, plain.ODD_TEXTS)


def test_token_counts_equal_the_library(odd):
    lib = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i: (len((t or "").encode()), len(lib.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(plain.ODD_TEXTS)}
    assert by_id(token_counts.count_tokens(odd, tokenizer_file("byte_bpe_50k.json").decode())) == want


def test_proven_strings_are_one_token():
    content = tokenizer_file("byte_bpe_50k.json").decode()
    lib, proven = tokenizers.Tokenizer.from_str(content), token_counts.whole_tokens(content)
    assert len(proven) > 40_000
    assert all(len(x.ids) == 1 for x in lib.encode_batch(proven, add_special_tokens=False))


def test_piece_ids_and_decoded_texts_equal_the_library(odd):
    lib = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = {i: (lib.encode(t or ""), lib.decode(lib.encode(t or ""))) for i, t in enumerate(plain.ODD_TEXTS)}
    assert by_id(sentencepiece_bpe.encode_decode(odd, tokenizer_file("piece_bpe_32k.model"))) == want


def test_quality_facts(odd):
    facts = quality_rules.assess(odd, keep=["doc_id"]).select("doc_id", *[
        f"facts.{k}" for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")])
    assert by_id(facts) == {i: plain.quality_facts(t) for i, t in enumerate(plain.ODD_TEXTS)}


def test_quality_rules_outvote_one_odd_rule(spark):
    good = [f"This is a plain sentence number {i} about rivers, hills and the towns that lie between them." for i in range(60)]
    junk = [f"## $$ BUY {i} NOW *** && || >> << %% ### WIN $$$ *** && CASH {i} ## !! !! ((( )))" for i in range(20)]
    shouted = "A PLAIN SENTENCE ABOUT RIVERS, HILLS AND TOWNS THAT SOMEONE WROTE IN CAPITALS ONLY, FOR ONCE."
    kept = [v[0] for _, v in sorted(by_id(quality_rules.assess(table(spark, [*good, *junk, shouted])).select("doc_id", "verdict.kept")).items())]
    assert kept == [True] * 60 + [False] * 20 + [True]


def test_personal_data_in_strict_formats(spark):
    texts = PRIVATE_TEXTS + plain.ODD_TEXTS
    found = personal_data.find_personal_data(table(spark, texts), keep=["doc_id"])
    want = {i: (",".join(f"{kind}:{a}:{b}" for a, _, kind, b in plain.personal_spans(t)),) for i, t in enumerate(texts)}
    assert by_id(found.select("doc_id", personal_data.span_text(F.col("personal.base")))) == want


def test_redaction_and_added_spans(spark):
    # Made-up keys, numbers and addresses.
    secrets = [f'set token = "{i:02d}ab34cd56ef78ab90cd12ef34ab56cd" and go' for i in range(40)]
    cards = [f"paid with 4111 1111 1111 1111 on day {i}" for i in range(40)]
    wrong = ["number 4111 1111 1111 1112 is no card"] * 20
    df = personal_data.find_personal_data(table(spark, secrets + cards + wrong))
    out = by_id(df.select("doc_id", personal_data.redact(F.col("text"), personal_data.all_spans(F.col("personal")))))
    assert out[0] == ('set token = "[SECRET]" and go',)
    assert out[47] == ("paid with [CARD] on day 7",)
    assert out[90] == (wrong[0],)


def test_named_secrets_with_few_or_no_digits(spark):
    # Made-up keys of letters with at most one digit, and long words that are none.
    letters = "QwErTyUiOpAsDfGhJkLzXcVbNm"
    keys = [letters[i % 20:] + letters[:i % 20] + ("" if i % 2 else "7") for i in range(40)]
    texts = [f'set password = "{k}" and go' for k in keys] + [f"an internationalization of {i} pages" for i in range(40)]
    df = personal_data.find_personal_data(table(spark, texts))
    out = by_id(df.select("doc_id", personal_data.redact(F.col("text"), personal_data.all_spans(F.col("personal")))))
    assert {out[i] for i in range(40)} == {('set password = "[SECRET]" and go',)}
    assert [out[i][0] for i in range(40, 80)] == texts[40:]


def test_license_phrases(spark):
    texts = LICENSE_TEXTS + plain.ODD_TEXTS
    found = licenses.scan_licenses(table(spark, texts)).select("doc_id", "n_words", "places", "phrase_labels")
    assert by_id(found) == {i: plain.license_places(t, licenses.PHRASES) for i, t in enumerate(texts)}


def test_notices_by_containment(spark):
    texts = ["a b c d e f", "e d c b x", "a b c x y", "A, b; c d\ne", None, "", "a b c d e a b c d e"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = sorted(map(tuple, licenses.find_notices(df, {"whole": "a b c d e"}, 0.8).collect()))
    assert found == [(0, "whole", 1.0), (1, "whole", 0.8), (3, "whole", 0.8), (6, "whole", 1.0)]


def test_notices_that_run_over_several_lines(spark):
    texts = [
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
        "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not",
        "\n".join(licenses.NOTICES["mit-notice"].split()), "Redistribution and use in source and binary forms\n\nwith or without modification",
    ]
    found = by_id(licenses.scan_licenses(table(spark, texts)).select("doc_id", "notice_labels"))
    assert found == {0: (["bsd"],), 1: (["mpl-2.0"],), 2: (["mit-notice"],), 3: ([],)}


def test_empty_tables(spark):
    none = table(spark, ["x"]).filter("false")
    assert token_counts.count_tokens(none, tokenizer_file("byte_bpe_50k.json").decode()).count() == 0
    assert sentencepiece_bpe.encode_decode(none, tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert quality_rules.assess(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0
