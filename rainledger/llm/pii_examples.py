"""Synthetic PII examples for unlabelled corpora, built by injecting values between corpus words.

PII values appear with and without context cues, as do hard negatives such as dates, order numbers
and checksums. All values are randomly generated; none comes from a real person.
"""

import re
import string
from functools import partial
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod

from rainledger.llm.batches import Columns, map_text_batches
from rainledger.llm.corpus import bounded_sample, text_or_empty
from rainledger.llm.pii_patterns import (
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

# Each placeholder in a template is replaced with a random character from its alphabet.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": string.digits + "abcdef",
    "&": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}

# Each _VALUE_TEMPLATES entry is (kind, preceding cues, templates). Kind is None for non-PII values.
_EMPTY_CUES = ("", "")
_VALUE_TEMPLATES = (
    (
        "email",
        (*_EMPTY_CUES, "mail ", "contact: ", "write to "),
        ("~~~~@~~~~~.~~~", "~~~.~~~~##@~~~~#.~~~~~.~~", "~é~~@~~ü~.~~"),
    ),
    (
        "email",
        (*_EMPTY_CUES, "mail ", "reach me: "),
        ("~~~~ [at] ~~~~ [dot] ~~~", "~~~(at)~~~~~.~~", "~~~~ at ~~~~ dot ~~~"),
    ),
    (
        "ip",
        (*_EMPTY_CUES, "host ", "client ip "),
        ("%%%%:%%%:%%%%:%:%%%%:%%:%%%%:%%%%", "2001:%%%::%%%%", "fe80::%%%:%%%%"),
    ),
    (
        "card",
        (*_EMPTY_CUES, "card ", "paid with "),
        ("4###############", "5###-####-####-####", "37## ###### #####"),
    ),
    (
        "card",
        (*_EMPTY_CUES, "amex ", "visa: "),
        ("37#############", "4### #### #### ####", "5###############"),
    ),
    (
        "phone",
        (*_EMPTY_CUES, "call ", "tel. ", "phone: "),
        ("(###) ###-####", "###-###-####", "###.###.####", "0# ## ## ## ##"),
    ),
    (
        "phone",
        ("call ", "mobile ", "fax: ", "phone number "),
        ("##########", "0### #######", "0## #### ####", "###-####"),
    ),
    ("ssn", (*_EMPTY_CUES, "SSN ", "social security no. "), ("###-##-####",)),
    ("ssn", ("SSN: ", "taxpayer number "), ("#########", "### ## ####")),
    (
        "iban",
        (*_EMPTY_CUES, "IBAN ", "account "),
        ("DE## #### #### #### #### ##", "GB##^^^^##############"),
    ),
    (
        "secret",
        ("password=", "password: ", 'token = "', "api_key=", "Bearer "),
        ("%" * 18, "%" * 40, "*" * 32),
    ),
    (
        "secret",
        ("password=", "pwd: ", "secret = '"),
        ("^~~~~~##!", "~~~~####", "*" * 10),
    ),
    (
        "secret",
        (*_EMPTY_CUES, "key "),
        ("AKIA" + "&" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32),
    ),
    (
        None,
        (*_EMPTY_CUES, "on ", "date: "),
        ("20##-0#-1#", "1#.0#.19##", "19##-20##", "1#:3#:0#", "0#-1#-20##"),
    ),
    (
        None,
        (*_EMPTY_CUES, "total ", "price: ", "pages "),
        ("## ### ###", "###.###.###", "####.##", "###-###", "## ## ##", "##.######"),
    ),
    (
        None,
        ("", "order ", "invoice no. ", "tracking id: "),
        ["#" * n for n in (7, 9, 10, 13, 16)],
    ),
    (
        None,
        ("order ", "serial ", "part no. ", "ref: "),
        ("###-###-####", "####-####-####-####", "###-##-####"),
    ),
    (
        None,
        ("", "ISBN ", "item "),
        ("978-#-###-#####-#", "^^##^^^^########", "^^## #### ####"),
    ),
    (
        None,
        ("", "commit ", "checksum: ", "id="),
        ("%" * 32, "%" * 40, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"),
    ),
    (
        None,
        ("note: ", "name=", 'class="', "see http:"),
        ("~~~~~~~", "^~~~~~~~~", "//~~~~.~~~/~~~~", "~~~~-~~~~~"),
    ),
    (
        None,
        _EMPTY_CUES,
        ("~~~~ at ~~~~~.~~~", "~~~~~~-~~~~~~-20##", "~~~~~_~~~~~~_v#_~~~", "%%:%%:%%"),
    ),
)

_INJECTIONS_PER_TEXT = 10
_WORDS_BETWEEN_VALUES = 5
# Fallback vocabulary for corpora too small to supply words for every example.
_FILLER_WORDS = "the and of it was for we then also with this from here".split()


def generate_synthetic_examples(docs: DataFrame, texts: int = 1000) -> DataFrame:
    """Generate ``texts`` examples, each a ``text`` using one document's words and its ``spans``."""
    sampled_ids = broadcast(bounded_sample(docs.select("doc_id"), "doc_id", texts))
    example_id = pmod(F.hash("doc_id"), lit(texts)).alias("id")
    source_texts = (
        docs.join(sampled_ids, "doc_id", "left_semi")
        .groupBy(example_id)
        .agg(F.max("text").alias("text"))
    )
    example_inputs = (
        docs.sparkSession.range(texts)
        .join(source_texts, "id", "left")
        .select("id", text_or_empty())
    )
    return map_text_batches(
        example_inputs, _generate_example_batch, f"text string, spans {SPANS_TYPE}"
    )


def inject_values(words: list[str], rng: Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    for kind, cues, templates in rng.choices(_VALUE_TEMPLATES, k=_INJECTIONS_PER_TEXT):
        cue = rng.choice(cues)
        value = _generate_value(kind, rng.choice(templates), rng)
        text += " ".join([*rng.choices(words, k=_WORDS_BETWEEN_VALUES), cue])
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        closing_quote = cue[-1] if cue.endswith(('"', "'")) else ""
        text += value + closing_quote + rng.choice([" ", " ", ", ", ". ", "\n"])
    return text, spans


def _generate_example_batch(batch: pa.RecordBatch) -> Columns:
    examples = [
        inject_values(
            [*filter(str.isalpha, text.split())] or _FILLER_WORDS, Random(example_id)
        )
        for example_id, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist())
    ]
    return {
        "text": [text for text, _ in examples],
        "spans": [spans for _, spans in examples],
    }


def _generate_value(kind: str | None, template: str, rng: Random) -> str:
    """Generate a random value from ``template``, retrying until any checksum is valid."""
    fill_template = partial(
        re.sub,
        ".",
        lambda match: rng.choice(_PLACEHOLDER_ALPHABETS.get(match[0], match[0])),
        template,
    )
    value = fill_template()
    while (kind == "card" and not passes_luhn(extract_digits(value))) or (
        kind == "iban" and iban_remainder(value) != 1
    ):
        value = fill_template()
    return value
