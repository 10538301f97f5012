"""Check constraints and allowed values for the central schema and the two nodes."""

from datetime import date

from kerbflow.operators.constraints import Check, not_null, one_of

# End of the reporting year, and the default as-of date for date-dependent jobs.
PERIOD_END = date(2024, 6, 30)

# Allowed values. Comparisons are sensitive to case and whitespace.
DISPOSAL_STATUSES = ("Pending", "Processing", "Completed", "Failed")
PICKUP_STATUSES = ("SCHEDULED", "PENDING", "COMPLETED", "CANCELLED")
WASTE_TYPES = ("PLASTIC", "PAPER", "GLASS", "METAL", "ORGANIC", "ELECTRONIC")
DISPOSAL_METHODS = ("LANDFILL", "RECYCLING", "COMPOST", "INCINERATION")

CORE_CHECKS = {
    "waste_type": (Check("chk_unit_cost", "unit_cost >= 0"),),
    "processing_plant": (Check("chk_capacity_positive", "capacity > 0"),),
    "waste_collection": (Check("chk_weight_positive", "weight > 0"),),
    "disposal": (one_of("chk_valid_status", "status", DISPOSAL_STATUSES),),
}

PICKUP_CHECKS = (
    Check("chk_weight_positive", "weight_kg > 0"),
    one_of("chk_valid_status", "status", PICKUP_STATUSES),
    one_of("chk_valid_waste_type", "waste_type", WASTE_TYPES),
)

NODE_DISPOSAL_CHECKS = (
    one_of("chk_disposal_method", "disposal_method", DISPOSAL_METHODS),
    # The name matches the facility constraint on the nodes, although it does not check a cost.
    not_null("facility", name="chk_positive_cost"),
)

COLLECTION_COMPLETENESS_CHECK = Check(
    "chk_whole_collection",
    """collection_id IS NOT NULL AND collector_id IS NOT NULL AND client_id IS NOT NULL
       AND type_id IS NOT NULL AND date_collected IS NOT NULL AND (weight > 0) IS TRUE""",
)

# Deletes require only an ID. Inserts and updates must include the full new row.
CHANGE_CHECKS = (
    one_of("chk_known_op", "op", ("INSERT", "UPDATE", "DELETE")),
    not_null("collection_id"),
    Check(
        COLLECTION_COMPLETENESS_CHECK.name,
        f"op = 'DELETE' OR ({COLLECTION_COMPLETENESS_CHECK.condition})",
    ),
)
