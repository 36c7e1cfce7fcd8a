"""Flow record schemas. A flow is one bidirectional conversation between endpoints A and B."""

from typing import NamedTuple


class FlowField(NamedTuple):
    """A flow column with its Spark type and CSV export header."""

    name: str
    type: str
    header: str


# The 14 columns of a conversation export, in model feature order.
FLOW_FIELDS = (
    FlowField("address_a", "string", "Address A"),
    FlowField("port_a", "bigint", "Port A"),
    FlowField("address_b", "string", "Address B"),
    FlowField("port_b", "bigint", "Port B"),
    FlowField("packets", "bigint", "Packets"),
    FlowField("bytes", "bigint", "Bytes"),
    FlowField("packets_ab", "bigint", "Packets A → B"),
    FlowField("bytes_ab", "bigint", "Bytes A → B"),
    FlowField("packets_ba", "bigint", "Packets B → A"),
    FlowField("bytes_ba", "bigint", "Bytes B → A"),
    FlowField("rel_start", "double", "Rel Start"),
    FlowField("duration", "double", "Duration"),
    FlowField("bits_ab", "double", "Bits/s A → B"),
    FlowField("bits_ba", "double", "Bits/s B → A"),
)

FLOW_COLUMNS = tuple(field.name for field in FLOW_FIELDS)
ADDRESS_COLUMNS = tuple(field.name for field in FLOW_FIELDS if field.type == "string")
INTEGER_COLUMNS = tuple(field.name for field in FLOW_FIELDS if field.type == "bigint")
FLOAT_COLUMNS = tuple(field.name for field in FLOW_FIELDS if field.type == "double")
MEASURE_COLUMNS = tuple(name for name in FLOW_COLUMNS if name not in ADDRESS_COLUMNS)

FLOW_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in FLOW_FIELDS)
ARCHIVE_SCHEMA = f"flow_id bigint, source_file string, row_no bigint, {FLOW_SCHEMA}"
LISTING_SCHEMA = "source_file string, modified_at timestamp"
REPORT_SCHEMA = (
    "report_id bigint, conversation_id bigint, sensor string, protocol string, "
    f"seen_at timestamp, received_at timestamp, {FLOW_SCHEMA}"
)
REVIEW_SCHEMA = (
    "review_id bigint, conversation_id bigint, verdict double, reviewed_at timestamp"
)

BENIGN, MALWARE = 0, 1
