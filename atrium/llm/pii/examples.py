"""Generate synthetic annotated sentences from templates to train the span model when no real annotations exist.

All values are derived from hashes rather than real personal data. In a format string, ``#`` stands for a digit,
``^`` for an uppercase letter, ``~`` for a lowercase letter, ``%`` for a hex digit and ``*`` for a letter or digit.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.llm.pii.generators import extract_digits, iban_remainder, luhn_remainder

_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "%": string.digits + "abcdef",
    "*": string.digits + string.ascii_letters,
}


@dataclass(frozen=True)
class Template:
    """Value formats and surrounding context for one ``kind`` of PII, or for negative examples if it is ``None``.

    Alternatives are separated by ``|``.
    """

    kind: str | None
    formats: str
    before: str = ""
    after: str = "|.|,|)"


_PLAIN_AT_EMAIL_FORMATS = "~~~~ at ~~~~~~~.com|~~~ at ~~~~~.org|~~~~~~~~ at ~~~~.net|~~~~~~ at ~~~.~~~~~.edu|~~~~~ at ~~~~~~~~~~.de"

TEMPLATES = (
    Template(
        "email",
        "~~~~ [at] ~~~~~ [dot] com|~~~.~~~~(at)~~~~~~.org|~~~~~## at ~~~~ dot net",
        "|email |contact: ",
    ),
    Template(
        "email",
        "~~~~~ @ ~~~~~.com|~~~~ AT ~~~~~~ DOT edu|~~~[at]~~~~.~~~.de",
        "|write to ",
    ),
    Template(
        None,
        "~~~~ at ~~~ dot ~~~~~|~~~~~ at ##.##|~~~~ @ #.##|~~~ at ~~~~~.~~~~",
        "|we |buy ",
    ),
    # When only the at sign is obfuscated, the preceding context is all that distinguishes an email from a site mention.
    Template(
        "email", _PLAIN_AT_EMAIL_FORMATS, "write to |email |e-mail: |contact: |mail to "
    ),
    Template(None, _PLAIN_AT_EMAIL_FORMATS, "|read |we |it is |the |see the |sold "),
    Template(
        None,
        "more at ~~~~~~~.com|online at ~~~~.org|me at www.~~~~~.net|it at ~~~~~~.de",
        "|read |find |buy ",
    ),
    Template(
        None,
        "us at ~~~~~~.com|form at ~~~~~.org|them at ~~~~.edu|~~~~ at the dot com",
        "contact |write to |",
    ),
    Template(
        "ip",
        "2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%|fe80::%%%%:%%%%|2001:db8::%%",
        "|ip |login from ",
    ),
    Template(None, "##:##:##|#:##:##|#:#:#|##:##:##:##", "|at |time |ratio "),
    Template(
        "card",
        "4### #### #### ####|5###-####-####-####|4###.####.####.####|5###############",
        "|card |visa ",
    ),
    Template("card", "37## ###### #####|4###############", "||amex "),
    Template(
        None,
        "#### #### #### ####|################|###############",
        "|order |serial no |ticket ",
    ),
    Template(
        "phone",
        "(###) ###-####|###-###-####|###.###.####|### ### ####|+1 (###) ###-####",
        "||call |phone: |fax ",
    ),
    Template(
        "phone",
        "0## #### ####|0# ## ## ## ##|0###/#######|(0##) ### ####|+## ### ### ###",
        "|tel. |mobile ",
    ),
    Template(
        "phone",
        "##########|###-####|### ### ###|#### ####",
        "call |phone: |tel |mobile number ",
    ),
    Template(
        None,
        "##########|#########|########|###-####|978-#-###-#####-#|#############",
        "|order |invoice no |isbn ",
    ),
    Template(
        None,
        "20##-0#-1#|1#.0#.20##|0#/2#/19##|19##-20##|20##-1#-0# ##|20## (##) ###",
        "||on |from |updated ",
    ),
    Template(
        None,
        "# ### ###|##.###.###|#.#######|##.#.####.###|# # # # #|##.## ##.##",
        "|total |version ",
        "| usd| km",
    ),
    Template(
        None,
        "1##.1##.1#.2#|##.1##.2#.1##|1##.1##.1##.1##|0.1#.1##.##|0.######",
        "||from ",
    ),
    Template(None, "###-###-####|###-##-####", "part no |sku |order |ref: "),
    Template("national_id", "###-##-####", "|ssn |social security number "),
    Template("national_id", "#########|### ## ####", "ssn: |tax id |national id "),
    Template(
        "iban",
        "DE## #### #### #### #### ##|GB##^^^^##############|FR## #### #### #### #### #### ###",
        "|iban ",
    ),
    Template(None, "^^##########|^^## #### ####|^^##^^^^########", "|sku |build "),
    Template(
        "secret",
        f"{'%' * 40}|{'%' * 32}|{'*' * 24}|{'*' * 40}",
        'token = "|api_key=|secret: |Bearer ',
        '"|',
    ),
    Template(
        "secret", f"AKIA^^#^^^^#^^^^^#^^|ghp_{'*' * 36}|sk_live_{'*' * 24}", "|key "
    ),
    Template(
        None,
        f"{'%' * 40}|{'%' * 32}|{'%' * 64}|%%%%%%%%-%%%%-%%%%-%%%%-{'%' * 12}",
        "|commit |sha256: |id=",
    ),
    Template(
        None,
        "~~~~/~~~~~~/20##/~~~~~-~~~~|~~~~~-~~~~~~-#-~~~~-~~~~~|^~~~~^~~~~~~^~~~~~~~~~#",
        "|see |path = ",
    ),
)

_FILLERS = "|Please note: |We have |and then |Das ist |voici |según |It was listed as "


def _sample_element(items: Column, *salt: Column | str) -> Column:
    salt_cols = (F.lit(part) if isinstance(part, str) else part for part in salt)
    return F.get(items, F.pmod(F.xxhash64("id", *salt_cols), F.size(items)).cast("int"))


def _sample_alternative(alternatives: Column, salt: str) -> Column:
    return _sample_element(F.split(alternatives, r"\|"), salt)


def _fill_placeholders(value_format: Column) -> Column:
    alphabets = F.create_map(
        *(F.lit(part) for entry in _ALPHABETS.items() for part in entry)
    )

    def sample_char(symbol: Column, index: Column) -> Column:
        return _sample_element(
            F.split(F.coalesce(F.try_element_at(alphabets, symbol), symbol), ""), index
        )

    return F.array_join(F.transform(F.split(value_format, ""), sample_char), "")


def _with_check_digits(value: Column, kind: Column) -> Column:
    payload = F.left(value, F.length(value) - 1)
    card_number = F.concat(
        payload,
        (
            (10 - luhn_remainder(F.concat(extract_digits(payload), F.lit("0")))) % 10
        ).cast("string"),
    )
    iban_check_digits = F.lpad(
        (98 - iban_remainder(F.overlay(value, F.lit("00"), 3))).cast("string"), 2, "0"
    )
    return (
        F.when(kind == "card", card_number)
        .when(kind == "iban", F.overlay(value, iban_check_digits, 3))
        .otherwise(value)
    )


def generate_annotated_examples(
    spark: SparkSession, count: int = 6000, first: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``(text, spans)`` with one value each, seeded by row IDs starting at ``first``."""
    templates = (
        F.struct(*(F.lit(value).alias(name) for name, value in vars(t).items()))
        for t in TEMPLATES
    )
    ids_df = spark.range(first, first + count, numPartitions=2)
    sampled_df = ids_df.select(
        "id", F.inline(F.array(_sample_element(F.array(*templates))))
    )
    filled_df = sampled_df.select(
        "kind",
        F.concat(
            _sample_alternative(F.lit(_FILLERS), "filler"),
            _sample_alternative(F.col("before"), "before"),
        ).alias("before"),
        F.concat(
            _sample_alternative(F.col("after"), "after"),
            F.lit(" "),
            _sample_alternative(F.lit(_FILLERS), "tail"),
        ).alias("after"),
        F.explode(
            F.array(_fill_placeholders(_sample_alternative(F.col("formats"), "format")))
        ).alias("value"),
    )
    start = F.length("before").alias("start")
    span = F.struct(start, (start + F.length("value")).alias("end"), "kind")
    return filled_df.select(
        F.concat(
            "before", _with_check_digits(F.col("value"), F.col("kind")), "after"
        ).alias("text"),
        F.filter(F.array(span), lambda item: item.kind.isNotNull()).alias("spans"),
    )
