"""Column expressions: parsed votes and prices, review weights, category labels."""

from revlens.functions.columns import (
    argmax_category,
    category_label,
    engagement_weight,
    image_count,
    max_category_count,
    parse_decimal_text,
    parse_images,
    parse_int_text,
    parse_price,
    text_vote,
    text_weight,
    vote_count,
    word_count,
)

__all__ = [
    "argmax_category", "category_label", "engagement_weight", "image_count",
    "max_category_count", "parse_decimal_text", "parse_images", "parse_int_text",
    "parse_price", "text_vote", "text_weight", "vote_count", "word_count",
]
