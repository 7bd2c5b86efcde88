"""Map AQI values to a health category, colour, health message and precautions."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.functions.numeric import as_column


class AqiCategory(NamedTuple):
    """A health category covering AQI values up to and including `up_to`."""

    up_to: float
    category: str
    color: str
    note: str
    advice: list[str]


# The six US EPA categories with their inclusive upper bounds and standard colours.
AQI_CATEGORIES = (
    AqiCategory(
        50,
        "Good",
        "#00e400",
        "The air is clean and carries next to no health risk.",
        [
            "Spend as long outside as you like.",
            "Air your rooms thoroughly.",
            "Plan demanding sport for today.",
        ],
    ),
    AqiCategory(
        100,
        "Moderate",
        "#ffff00",
        "Most people are unaffected; a few who react strongly to pollution may notice it.",
        [
            "Carry on with your usual plans.",
            "Ease off if you react strongly to pollution and begin to cough.",
            "Air your rooms outside rush hours.",
        ],
    ),
    AqiCategory(
        150,
        "Unhealthy for Sensitive Groups",
        "#ff7e00",
        "Children, older people and those with heart or lung conditions can be affected.",
        [
            "If you are at risk, keep hard work outside short.",
            "Take more breaks during sport and play.",
            "Have your inhaler or heart medication with you.",
            "Choose routes away from busy roads.",
        ],
    ),
    AqiCategory(
        200,
        "Unhealthy",
        "#ff0000",
        "Anyone can develop symptoms, and people at risk can develop serious ones.",
        [
            "Move your training indoors.",
            "If you are at risk, go out only briefly.",
            "Shut windows that face the street.",
            "Filter the air in the room where you sleep.",
            "Put on a particle mask for longer errands.",
            "Rest as soon as breathing feels harder than usual.",
        ],
    ),
    AqiCategory(
        300,
        "Very Unhealthy",
        "#8f3f97",
        "The risk of harm is high for the whole population.",
        [
            "Put off every outing that can wait.",
            "Keep children and older people inside all day.",
            "Leave windows and outer doors shut.",
            "Let air filters run around the clock.",
            "Go out only in a close-fitting particle mask.",
            "Switch home and car ventilation to recirculation.",
            "Ring a doctor about wheezing or a tight chest.",
        ],
    ),
    AqiCategory(
        math.inf,
        "Hazardous",
        "#7e0023",
        "This is an emergency: even short exposure can harm anyone.",
        [
            "Remain inside until levels fall.",
            "Avoid physical effort, indoors too.",
            "Block draughts around windows and doors.",
            "Gather in one room with a filter at full power.",
            "Light no candles, stoves or cigarettes.",
            "If you must leave, wear a respirator and be quick.",
            "Follow the instructions of the local authorities.",
            "Call emergency services for chest pain or shortness of breath.",
        ],
    ),
)


def _lookup_category_field(aqi: Column | str, field: str) -> Column:
    aqi = as_column(aqi)
    return F.coalesce(
        *[
            F.when(aqi <= level.up_to, F.lit(getattr(level, field)))
            for level in AQI_CATEGORIES
        ]
    )


def category(aqi: Column | str) -> Column:
    """Return the category name for an AQI value, or null for null input."""
    return _lookup_category_field(aqi, "category")


def color(aqi: Column | str) -> Column:
    """Return the category's colour as a hex code."""
    return _lookup_category_field(aqi, "color")


def health_message(aqi: Column | str) -> Column:
    """Return a one-sentence description of who is affected in this category."""
    return _lookup_category_field(aqi, "note")


def precautions(aqi: Column | str) -> Column:
    """Return the category's array of precautions. More severe categories have more."""
    return _lookup_category_field(aqi, "advice")
