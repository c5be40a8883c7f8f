"""Generate synthetic labeled PII examples from an unlabeled corpus.

Synthetic PII values and similar-looking non-PII values (hard negatives) are inserted between corpus words.
All values are randomly generated; none is real personal data.
"""

import random
import re
import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlex.llm import tasks
from guestlex.llm.pii_candidates import CONTEXT_KEYWORDS, iban_remainder, luhn_remainder

# Format placeholders: # is a digit, % a digit from 2 to 9, ~ a hex digit, ^ an uppercase letter or digit,
# * a letter or digit, & a number from 0 to 255, and ? a word from the source text.
_PII_FORMATS = {
    "email": (
        "?.?@?.com",
        "?##@?.example.org",
        "?.##@?#.?.com",
        "? at ? dot com",
        "? [at] ? [dot] net",
        "?(at)?.de",
        "? dot ? at ? dot org",
        "? @ ?.com",
        "?_?@?.co.uk",
    ),
    "ip": (
        "&.&.&.&",
        "&.&.&.&",
        "2001:db8:~~~~:~~~:~~~~:~~:~~~~:~~~~",
        "fe80::~~~~:~~~~:~~~:~~~~",
        "2001:db8::~~~~",
    ),
    "card": (
        "################",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
        "####.####.####.####",
        "3##############",
    ),
    "phone": (
        "+1 (###) %##-####",
        "+%# ## #### ####",
        "+%###########",
        "+%# # ## ## ## ##",
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "0% ## ## ## ##",
        "0%## #######",
        "0%#/#######",
        "1-8##-%##-####",
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE00" + " ####" * 4 + " ##",
        "DE00" + "#" * 18,
        "ES00" + " ####" * 5,
        "GB00^^^^" + "#" * 14,
    ),
    "secret": (
        "~" * 40,
        "~" * 32,
        "~" * 64,
        "*" * 24,
        "*" * 40,
        "*" * 43 + "=",
        "sk-" + "*" * 32,
        "AK" + "^" * 18,
    ),
}
_NON_PII_FORMATS = (
    "20##-0%-1#",
    "1#.0%.19##",
    "0%/2#/20##",
    "20##-0%-1# 1#:%#:%#",
    "1#:%#:%#",
    "19##-20##",
    "19## 19## 20## 20##",
    "#.#",
    "#.##.#",
    "##.#.%###.###",
    "%##.###.###",
    "% ### ###",
    "##.######",
    "#.###############",
    "& & & & & &",
    "978-#-###-#####-#",
    "978##########",
    "1#########",
    "1############",
    "#######",
    "########",
    "#####-####",
    "~~~~~~~~-~~~~-4~~~-a~~~-~~~~~~~~~~~~",
    "?@#.##.#",
    "? @?",
    "? @ ##.##",
    "?-?-?-20##",
    "/?/?/?/####",
    "?_?_?_v#",
)
# These formats are non-PII only when preceded by a context keyword such as "order" or "commit".
_AMBIGUOUS_FORMATS = (
    "################",
    "##############",
    "###-###-####",
    "#########",
    "~" * 40,
    "~" * 32,
    "^" * 18,
)

_ALPHABETS = {
    "#": string.digits,
    "%": string.digits[2:],
    "~": string.hexdigits[:16],
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
    "&": [str(number) for number in range(256)],
}
_FILLER_WORDS = ["lorem", "ipsum", "dolor", "amet"]
_EXAMPLES_PER_TEXT = 8


def generate_synthetic_examples(
    documents: DataFrame, n_examples: int = 6000
) -> DataFrame:
    """Generate about ``n_examples`` short texts labeled with their PII ``spans`` (``kind``, ``start``, ``end``).

    Context words come from documents sampled by a hash of their id. The output is deterministic for a given corpus.
    """
    texts = tasks.select_texts(documents)
    sampled_ids = (
        texts.select("doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(-(-n_examples // _EXAMPLES_PER_TEXT))
    )
    sampled_ids = tasks.settle(sampled_ids)
    examples_per_text = n_examples // max(sampled_ids.count(), 1)

    def generate_batch(batch: pa.RecordBatch) -> list:
        examples = []
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True
        ):
            rng = random.Random(doc_id)
            words = [
                word
                for word in text.split()
                if len(word) < 30 and not re.search("[0-9@]", word)
            ]
            examples.extend(
                _generate_example(rng, words or _FILLER_WORDS)
                for _ in range(examples_per_text)
            )
        return list(zip(*examples, strict=True))

    sampled_texts = texts.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    return tasks.map_texts(
        sampled_texts,
        generate_batch,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )


def _generate_example(rng: random.Random, words: list[str]) -> tuple[str, list[tuple]]:
    def sample_context() -> str:
        start = rng.randrange(len(words))
        return "".join(
            f"{word} " for word in words[start : start + rng.choice([0, 2, 8, 8, 8])]
        )

    def sample_word() -> str:
        return re.sub(r"[\W_]", "", rng.choice(words).lower()) or _FILLER_WORDS[0]

    text, spans = sample_context(), []
    for _ in range(rng.randint(1, 2)):
        kind, value, keyword = _generate_value(rng, sample_word)
        prefix, suffix = rng.choice(
            [("", "")] * 4 + [('"', '"'), ("", "."), ("", ","), ("", "!!"), ("<", ">")]
        )
        text += (keyword and keyword + rng.choice([" ", ": ", " = ", "="])) + prefix
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += f"{value}{suffix} {sample_context()}"
    use_uppercase = rng.random() < 0.1 and len(text.upper()) == len(text)
    return (text.upper() if use_uppercase else text).rstrip(), spans


def _generate_value(
    rng: random.Random, sample_word: Callable[[], str]
) -> tuple[str | None, str, str]:
    """Return a PII kind (None for non-PII), a random value, and the context keyword to precede it, if any."""
    draw, kind = rng.random(), None
    if draw < 0.6:
        kind = rng.choices(
            list(_PII_FORMATS), [2 + len(formats) for formats in _PII_FORMATS.values()]
        )[0]
        formats, keyword_prob = _PII_FORMATS[kind], 0.8 if kind == "secret" else 0.5
    else:
        formats, keyword_prob = (
            (_NON_PII_FORMATS, 0.3) if draw < 0.88 else (_AMBIGUOUS_FORMATS, 1)
        )
    template = rng.choice(formats)
    value = "".join(
        sample_word() if char == "?" else rng.choice(_ALPHABETS.get(char, char))
        for char in template
    )
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    # A mistyped card number is still PII, so leave some with an invalid Luhn check digit.
    if kind == "card" and rng.random() < 0.6:
        value = f"{value[:-1]}{-luhn_remainder(re.sub('[^0-9]', '', value[:-1]) + '0') % 10}"
    return (
        kind,
        value,
        (
            rng.choice(CONTEXT_KEYWORDS[kind or "harmless"].split())
            if rng.random() < keyword_prob
            else ""
        ),
    )
