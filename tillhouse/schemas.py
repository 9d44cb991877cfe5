"""Schemas for the shop database's source tables and the warehouse's records.

Field names match the wire format used by existing producers and consumers, including misspellings.
"""

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]


def columns(ddl: str) -> dict[str, str]:
    """Parse ``name type, name type`` DDL into a mapping of names to SQL types. Types must not contain spaces."""
    tokens = ddl.split()
    return {
        name: sql_type.rstrip(",")
        for name, sql_type in zip(tokens[::2], tokens[1::2], strict=True)
    }


def ddl(fields: Columns) -> str:
    """Format ``fields`` as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in fields.items())


@dataclass(frozen=True)
class SourceTable:
    """A shop database table as it appears in change records. The first field is the primary key."""

    name: str
    fields: Columns

    @property
    def key(self) -> str:
        return next(iter(self.fields))

    @property
    def numbers(self) -> Columns:
        """The numeric (non-string) fields."""
        return {
            name: sql_type
            for name, sql_type in self.fields.items()
            if sql_type != "string"
        }


@dataclass(frozen=True)
class Dimension(SourceTable):
    """A dimension table used to enrich facts.

    ``snapshot_columns`` are the database columns corresponding to ``fields``, in the same order.
    """

    name_field: str
    snapshot_columns: Columns

    @property
    def snapshot_name(self) -> str:
        return f"src_{self.name}"

    @property
    def attributes(self) -> list[str]:
        """All fields except the primary key and the name field."""
        return [
            field for field in self.fields if field not in (self.key, self.name_field)
        ]


ORDERS = SourceTable(
    "orders",
    columns("""
        orderId bigint, orderNo string, userId bigint, orderStatus int, goodsMoney double,
        deliverType int, deliverMoney double, totalMoney double, realTotalMoney double, payType int,
        isPay int, areaId int, areaIdPath string, userName string, userAddress string,
        userPhone string, orderScore int, isInvoice int, invoiceClient string, orderRemarks string,
        orderSrc int, needPay double, payRand int, orderType int, isRefund int, isAppraise int,
        cancelReason int, rejectReason int, rejectOtherReason string, isClosed int,
        goodsSearchKeys string, orderunique string, receiveTime string, deliveryTime string,
        tradeNo string, dataFlag int, createTime string, settlementId int, commissionFee double,
        scoreMoney double, useScore int, orderCode string, extraJson string, orderCodeTargetId int,
        noticeDeliver int, invoiceJson string, lockCashMoney double, payTime string, isBatch int,
        totalPayFee int, isFromCart string
    """),
)
LINES = SourceTable(
    "order_goods",
    columns(
        "ogId bigint, orderId bigint, goodsId bigint, goodsNum bigint, goodsPrice double"
    ),
)
GOODS = Dimension(
    "goods",
    columns(
        "goodsId bigint, goodsName string, shopId bigint, goodsCatId bigint, shopPrice double"
    ),
    "goodsName",
    columns(
        "goods_id bigint, goods_name string, shop_id bigint, goods_cat_id bigint, shop_price decimal(11,2)"
    ),
)
SHOPS = Dimension(
    "shops",
    columns("shopId bigint, areaId bigint, shopName string, shopCompany string"),
    "shopName",
    columns("shop_id bigint, area_id bigint, shop_name string, shop_company string"),
)
GOODS_CATS = Dimension(
    "goods_cats",
    columns("catId bigint, parentId string, catName string, cat_level string"),
    "catName",
    columns("cat_id bigint, parent_id bigint, cat_name string, cat_level int"),
)
ORG = Dimension(
    "org",
    columns("orgId bigint, parentId bigint, orgName string, orgLevel int"),
    "orgName",
    columns("org_id bigint, parent_id bigint, org_name string, org_level int"),
)
SHOP_CATS = Dimension(
    "shop_cats",
    columns("catId bigint, parentId string, catName string, catSort string"),
    "catName",
    columns("cat_id bigint, parent_id bigint, cat_name string, cat_sort int"),
)

DIMENSIONS = (GOODS, SHOPS, GOODS_CATS, ORG, SHOP_CATS)
SOURCE_TABLES = (ORDERS, LINES, *DIMENSIONS)

# Values of orderStatus.
REFUSED = -3
UNPAID = -2
CANCELLED = -1
AWAITING_DISPATCH = 0
IN_DELIVERY = 1
RECEIVED = 2

# The dataFlag value for a row that its owner has deleted but that remains in the database.
SOFT_DELETED = -1

CHANGE_RECORD = columns(
    "seq bigint, src_table string, event_type string, cols map<string,string>, commit_time timestamp"
)

# All five dimensions share one schema, so they can be built in a single pass over the change log.
DIMENSION_KEY = columns("dim_name string, dim_key bigint")
DIMENSION_VALUES = columns("""
    name string, shopId bigint, goodsCatId bigint, shopPrice double, areaId bigint,
    shopCompany string, parentId string, orgLevel int, cat_level string, catSort string
""")
DIMENSION_ROW = DIMENSION_KEY | DIMENSION_VALUES
DIMENSION_CHANGE = DIMENSION_ROW | columns("seq bigint, deleted boolean")

WIDE_LINE = columns("""
    ogId bigint, orderId bigint, goodsId bigint, goodsNum bigint, goodsPrice double,
    goodsName string, shopId bigint, goodsThirdCatId bigint, goodsThirdCatName string,
    goodsSecondCatId bigint, goodsSecondCatName string, goodsFirstCatId bigint,
    goodsFirstCatName string, areaId bigint, shopName string, shopCompany string, cityId bigint,
    cityName string, regionId bigint, regionName string
""")
WIDE_GOODS = columns("""
    goodsId bigint, goodsSn string, productNo string, goodsName string, goodsImg string,
    shopId string, shopName string, goodsType string, marketPrice string, shopPrice string,
    warnStock string, goodsStock string, goodsUnit string, goodsTips string, isSale string,
    isBest string, isHot string, isNew string, isRecom string, goodsCatIdPath string,
    goodsThirdCatId bigint, goodsThirdCatName string, goodsSecondCatId bigint,
    goodsSecondCatName string, goodsFirstCatId bigint, goodsFirstCatName string, shopCatId1 string,
    shopCatName1 string, shopCatId2 string, shopCatName2 string, brandId string, goodsDesc string,
    goodsStatus string, saleNum string, saleTime string, visitNum string, appraiseNum string,
    isSpec string, gallery string, goodsSeoKeywords string, illegalRemarks string, dataFlag string,
    createTime string, isFreeShipping string, goodsSerachKeywords string, modifyTime string,
    cityId bigint, cityName string, regionId bigint, regionName string
""")
WIDE_CART = columns("""
    goodsId string, userId string, count int, guid string, addTime string, ip string,
    goodsPrice double, goodsName string, goodsCat3 string, goodsCat2 string, goodsCat1 string,
    shopId string, shopName string, shopProvinceId string, shopProvinceName string,
    shopCityId string, shopCityName string, clientProvince string, clientCity string
""")
WIDE_COMMENT = columns("""
    userId string, userName string, orderGoodsId string, starScore int, comments string,
    assetsViedoJSON string, createTime string, goodsId string, goodsName string, shopId bigint
""")
WIDE_CLICK = columns("""
    uid string, ip string, requestTime string, requestMethod string, requestUrl string,
    requestProtocol string, responseStatus int, responseBodyBytes string, referer string,
    userAgent string, referDomain string, province string, city string, requestDateTime string
""")
