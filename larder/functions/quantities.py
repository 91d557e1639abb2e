"""Parse free-text pack and serving sizes such as ``1,5 L``, ``6 x 33cl`` and ``1 cup (240 ml)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grams or millilitres per unit. Labels state nutrients per 100 g of food or 100 ml of drink, so g and ml are equated.
UNIT_CONVERSION_FACTORS = {
    "mg": 0.001,
    "g": 1.0,
    "kg": 1000.0,
    "ml": 1.0,
    "cl": 10.0,
    "dl": 100.0,
    "l": 1000.0,
}

# A comma before three digits could be a thousands or a decimal separator, so such numbers are not parsed.
_NUMBER_PATTERN = r"(\d+(?:\.\d+|,\d\d?)?)"
_MULTIPLY_PATTERN = " *[x×*] *"
# An amount and its unit, with an optional pack count before or after.
_QUANTITY_PATTERN = rf"(?<![\d.,/-])(?:{_NUMBER_PATTERN}{_MULTIPLY_PATTERN})?{_NUMBER_PATTERN} *({'|'.join(UNIT_CONVERSION_FACTORS)})(?!\p{{L}})(?:{_MULTIPLY_PATTERN}{_NUMBER_PATTERN})?"
# Matches separated digit groups ("6 330 ml" is six cans but "1 500 ml" is one bottle) and text with two multipliers.
_AMBIGUOUS_PATTERN = rf"\d[\p{{Zs}}'’]\d|{_MULTIPLY_PATTERN}\d.*{_MULTIPLY_PATTERN}\d"


def parse_quantity(text: Column) -> Column:
    """Parse the first metric quantity in ``text`` into grams or millilitres, multiplied by the pack count.

    Returns null if there is no quantity or the text is ambiguous.
    """
    lowered = F.lower(text)
    leading_count, amount, unit, trailing_count = (
        F.regexp_extract(lowered, _QUANTITY_PATTERN, group) for group in (1, 2, 3, 4)
    )
    unit_factor = F.try_element_at(
        F.create_map(
            *(F.lit(part) for pair in UNIT_CONVERSION_FACTORS.items() for part in pair)
        ),
        unit,
    )

    def parse_factor(digits: Column) -> Column:
        return F.coalesce(
            F.translate(F.nullif(digits, F.lit("")), ",", ".").cast("double"), F.lit(1)
        )

    return F.when(
        (unit != "") & ~lowered.rlike(_AMBIGUOUS_PATTERN),
        parse_factor(leading_count)
        * parse_factor(amount)
        * parse_factor(trailing_count)
        * unit_factor,
    )
