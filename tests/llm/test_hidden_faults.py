"""Texts made up to mislead an operator: prepared hash collisions and neighbours that show through."""

from base64 import b64decode

import numpy as np

from starlens.llm import language_id, repeated_passages

# Two different texts of 400 bytes with equal sums of letters times powers modulo 2^64, whatever the power's base.
ALIKE = (
    "eGV5bGFzY3Q6Ly86Lzo6Ly86Oi86Ly86Lzo6LzovLzo6Ly86Lzo6L1ZcXFZcVlZcXFZWXFZcXFZcVlZcVlxcVlZcXFZcVlZcdiQkdiR2diQkdnYkdiQkdiR2diR2JCR2diQkdiR2diR0bGx0bHR0bGx0dGx0bGx0bHR0bHRsbHR0bGx0bHR0bCw7Oyw7LCw7OywsOyw7Oyw7LCw7LDs7LCw7Oyw7LCw7THZ2THZMTHZ2TEx2THZ2THZMTHZMdnZMTHZ2THZMTHZBcHBBcEFBcHBBQXBBcHBBcEFBcEFwcEFBcHBBcEFBcDpiYjpiOjpiYjo6YjpiYjpiOjpiOmJiOjpiYjpiOjpiIGFuZCB0aGVuIHRoZSBjb21tb24gZW5kIG9mIGJvdGggdGV4dHMgZm9sbG93cyBoZXJlLCB3b3JkIGFmdGVyIHdvcmQsIHVudGlsIGZvdXIgaHVuZHJlZCBieXRlcyBhcmUgZnVsbDsgIGFuZCB0aGVuIHRoZSBjb21tb24gZW5kIG9mIGJvdA==",
    "eGV5bGFzY3QvOjovOi8vOjovLzovOjovOi8vOi86Oi8vOjovOi8vOlxWVlxWXFxWVlxcVlxWVlxWXFxWXFZWXFxWVlxWXFxWJHZ2JHYkJHZ2JCR2JHZ2JHYkJHYkdnYkJHZ2JHYkJHZsdHRsdGxsdHRsbHRsdHRsdGxsdGx0dGxsdHRsdGxsdDssLDssOzssLDs7LDssLDssOzssOywsOzssLDssOzssdkxMdkx2dkxMdnZMdkxMdkx2dkx2TEx2dkxMdkx2dkxwQUFwQXBwQUFwcEFwQUFwQXBwQXBBQXBwQUFwQXBwQWI6OmI6YmI6OmJiOmI6OmI6YmI6Yjo6YmI6OmI6YmI6IGFuZCB0aGVuIHRoZSBjb21tb24gZW5kIG9mIGJvdGggdGV4dHMgZm9sbG93cyBoZXJlLCB3b3JkIGFmdGVyIHdvcmQsIHVudGlsIGZvdXIgaHVuZHJlZCBieXRlcyBhcmUgZnVsbDsgIGFuZCB0aGVuIHRoZSBjb21tb24gZW5kIG9mIGJvdA==")


def test_different_passages_with_prepared_hashes_stay(spark):
    texts = [b64decode(text).decode() for text in ALIKE]
    assert texts[0] != texts[1] and {len(text) for text in texts} == {400}
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + "!"])), "doc_id long, text string")
    found = {row["doc_id"]: bytes(row["kept"]) for row in repeated_passages.repeated_passages(docs).collect()}
    assert found == {0: b"", 1: texts[1].encode(), 2: b"!"}


def test_language_does_not_depend_on_the_next_text(spark):
    words = {"en": "the house and the garden", "de": "das haus und der garten", "fr": "la maison et le jardin"}
    docs = spark.createDataFrame([(text + f" {k}", lang) for lang, text in words.items() for k in range(9)],
                                 "text string, lang string")
    model = language_id.train_language_model(docs)
    texts = [b"a", b"die", b"", b"le", b"the", b"\xc3\xa9", b"ja", b""]
    alone = [model.predict(np.frombuffer(text, np.uint8), np.array([0, len(text)])) for text in texts]
    for order in (range(8), range(7, -1, -1)):
        flat = np.frombuffer(b"".join(texts[k] for k in order), np.uint8)
        best, score = model.predict(flat, np.cumsum([0, *[len(texts[k]) for k in order]]))
        assert [(b, round(s, 6)) for b, s in zip(best, score)] == [
            (alone[k][0][0], round(alone[k][1][0], 6)) for k in order]
