"""Declared schemas of the twelve input tables."""

from collections.abc import Iterable, Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DATE = DateType()
MONEY = DecimalType(18, 4)
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_HIT_SCHEMA = _struct(
    time=BIGINT,
    type=TEXT,
    page=_struct(pagepath=TEXT),
    ecommerceaction=_struct(action_type=TEXT),
    product=ArrayType(
        _struct(
            productsku=TEXT,
            v2productname=TEXT,
            productquantity=BIGINT,
            productrevenue=BIGINT,
            productprice=BIGINT,
        )
    ),
)

SCHEMAS: dict[str, StructType] = {
    "order_detail": _struct(
        salesorderdetailid=BIGINT,
        salesorderid=BIGINT,
        productid=BIGINT,
        specialofferid=BIGINT,
        orderqty=BIGINT,
        unitprice=MONEY,
        linetotal=MONEY,
        modifieddate=TIMESTAMP,
    ),
    "order_header": _struct(
        salesorderid=BIGINT,
        customerid=BIGINT,
        territoryid=BIGINT,
        status=BIGINT,
        modifieddate=TIMESTAMP,
        orderdate=TIMESTAMP,
        subtotal=MONEY,
        remarks=TEXT,
    ),
    "product": _struct(
        productid=BIGINT, name=TEXT, productsubcategoryid=TEXT, listprice=MONEY
    ),
    "subcategory": _struct(
        productsubcategoryid=BIGINT, name=TEXT, productcategoryid=BIGINT
    ),
    "special_offer": _struct(
        specialofferid=BIGINT,
        type=TEXT,
        discountpct=DecimalType(5, 4),
        startdate=TIMESTAMP,
        enddate=TIMESTAMP,
    ),
    "work_order": _struct(
        workorderid=BIGINT, productid=BIGINT, stockedqty=BIGINT, modifieddate=TIMESTAMP
    ),
    "purchase_order": _struct(
        purchaseorderid=BIGINT,
        revisionnumber=BIGINT,
        vendorid=BIGINT,
        status=BIGINT,
        totaldue=MONEY,
        modifieddate=TIMESTAMP,
    ),
    "sessions": _struct(
        fullvisitorid=TEXT,
        visitstarttime=BIGINT,
        visitnumber=BIGINT,
        date=TEXT,
        trafficsource=_struct(source=TEXT, medium=TEXT),
        device=_struct(devicecategory=TEXT),
        totals=_struct(
            visits=BIGINT, pageviews=BIGINT, transactions=BIGINT, bounces=BIGINT
        ),
        hits=ArrayType(_HIT_SCHEMA),
        exportedat=TIMESTAMP,
    ),
    "cases": _struct(
        location=TEXT,
        date=DATE,
        continent=TEXT,
        population=BIGINT,
        total_cases=BIGINT,
        new_cases=BIGINT,
        total_deaths=BIGINT,
        new_deaths=BIGINT,
        reportedat=TIMESTAMP,
    ),
    "vaccinations": _struct(
        location=TEXT, date=DATE, new_vaccinations=BIGINT, reportedat=TIMESTAMP
    ),
    "outlet_order_detail": _struct(
        outletlineid=BIGINT,
        outletid=BIGINT,
        holdout=BooleanType(),
        productid=BIGINT,
        specialofferid=BIGINT,
        orderqty=BIGINT,
        unitprice=MONEY,
        modifieddate=TIMESTAMP,
    ),
}
SCHEMAS["campaign_sessions"] = SCHEMAS["sessions"]


def iter_leaf_fields(
    data_type: DataType, path: str = ""
) -> Iterator[tuple[str, DataType]]:
    """Yield the lower-case path and data type of every leaf field. In a path, ``[]`` marks an array."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from iter_leaf_fields(
                field.dataType, f"{path}.{field.name.lower()}".lstrip(".")
            )
    elif isinstance(data_type, ArrayType):
        yield from iter_leaf_fields(data_type.elementType, f"{path}[]")
    else:
        yield path, data_type


def get_schema(table: str, columns: Iterable[str] | None = None) -> StructType:
    """Return a table's schema, optionally pruned to the given columns.

    A column may be a dotted path through structs and arrays, such as ``hits.product.productsku``.
    """
    if columns is None:
        return SCHEMAS[table]
    return _prune_schema(SCHEMAS[table], [column.split(".") for column in columns])


def _prune_schema(data_type: DataType, paths: list[list[str]]) -> DataType:
    if [] in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_schema(data_type.elementType, paths))
    subpaths: dict[str, list[list[str]]] = {}
    for name, *subpath in paths:
        if not isinstance(data_type, StructType) or name not in data_type.names:
            raise KeyError(f"no field {name!r} in {data_type.simpleString()}")
        subpaths.setdefault(name, []).append(subpath)
    return _struct(
        **{
            name: _prune_schema(data_type[name].dataType, subpaths[name])
            for name in data_type.names
            if name in subpaths
        }
    )
