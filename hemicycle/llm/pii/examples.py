"""Synthetic sentences with PII and hard negatives, for training when no annotated text is available.

Every value is randomly generated from a mask. None is real personal data or a working credential.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.llm.expressions import bind
from hemicycle.llm.pii.candidates import passes_luhn

# The alphabet for each mask placeholder. A trailing ! is replaced with the Luhn check digit.
_MASK_ALPHABETS = {
    "#": string.digits,
    "^": string.digits[2:],
    "~": string.ascii_lowercase,
    "&": string.ascii_uppercase,
    "%": string.hexdigits[:16],
    "*": string.ascii_letters + string.digits,
}
_PREFIX_MASKS = (
    "|~~~~~ ~~~ |&~~~ ~~ ~~~~~~, |~~~~ ~~~~~~~. |~~~ ~~~~\n|~~~~~ ~~ ~~~~~~~~ ~~~ "
)
_SUFFIX_MASKS = "|.| ~~~ ~~~~~|, ~~ ~~~~|. &~~~ ~~~|\n&~~~~"


class Template(NamedTuple):
    """Pipe-separated alternative masks for one ``kind`` of value (empty for non-PII) and its surrounding context."""

    kind: str
    masks: str
    before: str = ""
    after: str = ""


_PHONE_PREFIXES = "call |Phone: |tel. |Telefon |mobile |fax |call me at |contact us on |phone number is "
_CARD_PREFIXES = "card |Visa |credit card number |card no. |Karte |carte |tarjeta "
_ITEM_PREFIXES = (
    "order |Order no. |invoice |SKU |serial number |tracking |ref. |ISBN |#|/items/"
)

TEMPLATES = (
    Template(
        "email",
        "~~~~.~~~~~@~~~~~.com|~~~##@~~~~.~~~~~~.org|~~é~~@~~~~ü~.de",
        "|email |write to ",
    ),
    Template(
        "email",
        "~~~~ [at] ~~~~~ [dot] com|~~~.~~~~(at)~~~~~.org|~~~~~ @ ~~~~~~ dot net",
        "|mail: |contact ",
    ),
    Template(
        "", "~~~~~ @ #.##|## @ ##.##|~~~~~~ @ ###.#", "|price |total ", "| EUR| USD"
    ),
    Template("ip", "1##.##.#.1##|##.1##.##.#", "|from |IP |host |client "),
    Template(
        "ip",
        "2###:%%%%:%%%::%%%%|fe80::%%%:%%%%:%%%%:%%%%|2###:%%%:%%%%:%:%%%%:%%:%%%%:%%%%",
        "|IP |address ",
    ),
    Template(
        "",
        "1#:3#:4#|0#:2#:1#|#:##:##|##:#:##:###|^.^.^###.^###|#.##.9##.#",
        "|at |version |build ",
    ),
    Template(
        "card",
        "4##############!|5### #### #### ###!|4###-####-####-###!|4###.####.####.###!",
        f"|||{_CARD_PREFIXES}",
    ),
    Template("card", "^##############!|37## ###### ####!|3#############!"),
    Template(
        "card", "4###############|5### #### #### ####|4############", _CARD_PREFIXES
    ),
    Template(
        "",
        "^###############|978##########|#### #### #### ####|1############|##################",
        f"||||{_ITEM_PREFIXES}",
    ),
    Template(
        "phone",
        "(^##) ^##-####|+# (^##) ^##-####|^##-^##-####|+## ## #### ####|(##) 9####-####",
        f"||||{_PHONE_PREFIXES}",
    ),
    Template(
        "phone",
        "0^ ## ## ## ##|0^# #### ####|0^## #######|^##.^##.####|+## ### ### ###",
        f"||{_PHONE_PREFIXES}",
    ),
    Template("phone", "^#########|^##-####|^## ### ###|0^########", _PHONE_PREFIXES),
    Template(
        "",
        "^#########|^########|^##-####|^###-####|^##-^##-####|^####-#####|^##-##-####",
        _ITEM_PREFIXES,
    ),
    Template(
        "",
        "^#########|^#######|^## ### ###|^#.###.###|^##.###.###|^#.######",
        "||total |$",
        "|| EUR| km| views",
    ),
    Template(
        "", "20##-0^-1#|1#.0^.19##|19##-20##|20##0^1#|^####|###-###", "|on |from |page "
    ),
    Template(
        "national_id",
        "^##-##-####|###.###.###-##",
        "|SSN |social security number |CPF ",
    ),
    Template(
        "iban",
        "DE## #### #### #### #### ##|GB##&&&&##############|ES######################",
        "|IBAN |account ",
    ),
    Template(
        "iban",
        "FR## #### #### #### #### #### ###|NL## &&&& #### #### ##|BE## #### #### ####",
        "|IBAN: |Konto ",
    ),
    Template("", "&&##&&&&&#&#|&&##########|&&##&&#&&&&#&&&", f"||{_ITEM_PREFIXES}"),
    Template(
        "secret",
        f"**********#*|~~~~~~##|{'%' * 18}|{'%' * 40}|{'*' * 31}#",
        "password=|pwd: |api_key=|secret: ",
    ),
    Template(
        "secret",
        f"{'%' * 32}|{'%' * 40}|{'*' * 23}#|&~~~~~##",
        'token = "|"secret": "|password="',
        '"',
    ),
    Template(
        "secret",
        f"AKIA{'&' * 16}|AKIA&&#&&&#&&&&&#&&&|ghp_{'*' * 36}|sk-#{'*' * 31}",
        "||key |Bearer ",
    ),
    Template(
        "",
        "~~~~~~~~|&~~~~~~|xxxxxxxx|~~~~~~|~~~.~~~~~()|<~~~~-~~~~~>",
        "password: |key: |token = |secret=",
    ),
    Template(
        "",
        f"{'%' * 32}|{'%' * 40}|%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
        "||commit |sha256 |checksum: |/",
    ),
    Template(
        "",
        "~~~~-~~~~~~-~~~-~~~~~-20##|~~~~~~_~~~~_~~~~~~~~_~~~|&&&&_&&&&&&&_&&&&&&&&&",
        "||/",
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 8000
) -> DataFrame:
    """Deterministically generate ``num_examples`` rows, each with a short ``text`` and the PII ``spans`` in it."""

    def random_index(size: Column, *salts: Column) -> Column:
        return F.pmod(F.xxhash64("id", *salts), size).cast("int")

    def select_template_field(values: Sequence[str]) -> Column:
        return F.lit(list(values))[(F.col("id") % len(values)).cast("int")]

    def fill_mask(choices: Column, name: str) -> Column:
        def sample_char(symbol: Column, position: Column) -> Column:
            alphabet = F.coalesce(F.try_element_at(alphabets, symbol), symbol)
            return F.substring(
                alphabet,
                1
                + random_index(
                    F.greatest(F.length(alphabet), F.lit(1)), F.lit(name), position
                ),
                1,
            )

        mask = bind(
            F.split(choices, r"\|"),
            lambda masks: masks[random_index(F.size(masks), F.lit(name))],
        )
        return F.array_join(F.transform(F.split(mask, ""), sample_char), "").alias(name)

    alphabets = F.map_from_arrays(
        F.lit(list(_MASK_ALPHABETS)), F.lit(list(_MASK_ALPHABETS.values()))
    )
    kind, masks, before, after = map(select_template_field, zip(*TEMPLATES))
    parts = spark.range(num_examples).select(
        kind.alias("kind"),
        F.concat(
            fill_mask(F.lit(_PREFIX_MASKS), "opening"), fill_mask(before, "before")
        ).alias("head"),
        fill_mask(masks, "value"),
        F.concat(
            fill_mask(after, "after"), fill_mask(F.lit(_SUFFIX_MASKS), "ending")
        ).alias("tail"),
    )
    luhn_candidates = F.transform(
        F.lit(list(string.digits)), lambda digit: F.replace("value", F.lit("!"), digit)
    )
    value = F.when(
        F.col("value").endswith("!"), F.filter(luhn_candidates, passes_luhn)[0]
    ).otherwise(F.col("value"))
    span = F.struct(
        F.length("head").alias("start"),
        (F.length("head") + F.length("value")).alias("end"),
        "kind",
    )
    return parts.select(
        F.concat("head", value, "tail").alias("text"),
        F.filter(F.array(span), lambda s: s["kind"] != "").alias("spans"),
    )
