"""Example Data Vault model for order data, showing that a vault can be defined declaratively."""

from hubloom.schema import BIGINT, TEXT, Field
from hubloom.vault import Attribute, Hub, Link, Satellite, VaultModel

ORDERS_MODEL = VaultModel(
    record_source="orders",
    declared=(
        Hub(
            "hub_customer",
            business_key=(Field("customer_id", BIGINT),),
            sources={"customer": ("c_custkey",), "orders": ("o_custkey",)},
        ),
        Hub(
            "hub_order",
            business_key=(Field("order_id", BIGINT),),
            sources={"orders": ("o_orderkey",), "lineitem": ("l_orderkey",)},
        ),
        Hub(
            "hub_part",
            business_key=(Field("part_id", BIGINT),),
            sources={"lineitem": ("l_partkey",)},
        ),
        Link(
            "lnk_order_customer",
            source="orders",
            key=("o_orderkey", "o_custkey"),
            hubs={"hub_order": ("o_orderkey",), "hub_customer": ("o_custkey",)},
        ),
        Link(
            "lnk_order_line",
            source="lineitem",
            key=("l_orderkey", "l_partkey", "l_linenumber"),
            hubs={"hub_order": ("l_orderkey",), "hub_part": ("l_partkey",)},
        ),
        Satellite(
            "sat_customer",
            parent="hub_customer",
            source="customer",
            key=("c_custkey",),
            attributes=(
                Attribute("name", TEXT, copy_of="c_name"),
                Attribute("market_segment", TEXT, copy_of="c_mktsegment"),
            ),
        ),
    ),
)
