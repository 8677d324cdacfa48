"""Declared schemas of the raw tables. All fields are nullable.

Reading with a declared schema skips schema inference from file footers, allows the same table to be
read as a stream, and returns nulls for fields that a region has not yet received.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DAY = DateType()
TIMESTAMP = TimestampType()


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of the base schemas, followed by the keyword fields."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def struct_array(**fields: DataType) -> ArrayType:
    """Build an array-of-structs type with the given fields."""
    return ArrayType(struct(**fields))


def merge_schemas(declared: DataType, actual: DataType) -> DataType:
    """Recursively extend the declared type with fields that exist only in ``actual``."""
    if isinstance(declared, ArrayType) and isinstance(actual, ArrayType):
        return ArrayType(merge_schemas(declared.elementType, actual.elementType))
    if not (isinstance(declared, StructType) and isinstance(actual, StructType)):
        return declared
    unmatched_fields = {field.name.lower(): field for field in actual}
    merged_fields = [
        StructField(
            field.name,
            merge_schemas(
                field.dataType, unmatched_fields.pop(field.name.lower(), field).dataType
            ),
        )
        for field in declared
    ]
    return StructType([*merged_fields, *unmatched_fields.values()])


AMOUNT = struct(
    currencyCode=STRING,
    simpleAmount=struct(minorAmount=LONG, taxationCountryCode=STRING),
    amountWithTax=struct(
        minorAmountInclTax=LONG,
        taxMinorAmount=LONG,
        taxRateMinorUnits=LONG,
        taxationCountryCode=STRING,
        taxDocumentReference=STRING,
        components=struct_array(description=STRING),
    ),
)

ITEMS = struct_array(
    subscriptionDetails=struct(
        servicePeriod=struct(startDate=TIMESTAMP, endDate=TIMESTAMP)
    )
)


def _build_transaction_schema(returned: StructType) -> StructType:
    transitions = struct_array(
        occurred=TIMESTAMP,
        pending=struct(providerPaymentReference=STRING),
        successful=struct(providerPaymentReference=STRING),
        canceled=struct(reason=STRING),
        failed=struct(providerPaymentReference=STRING, reason=STRING),
        retrying=struct(nextRetry=TIMESTAMP, reason=STRING),
        refunding=struct(
            providerRefundReference=STRING, source=STRING, amountDetails=returned
        ),
        refunded=struct(
            providerRefundReference=STRING,
            refundReference=STRING,
            source=STRING,
            amountDetails=returned,
        ),
        refundFailed=struct(reason=STRING),
        chargeback=struct(providerChargebackReference=STRING, amountDetails=returned),
        timedOut=struct(emptyObject=STRING),
        revoked=struct(reason=STRING),
        chargebackRejected=struct(providerChargebackReference=STRING, reason=STRING),
        corrected=struct(
            providerPaymentReference=STRING, providerRefundReference=STRING
        ),
    )
    return struct(
        id=STRING,
        realm=STRING,
        userId=STRING,
        created=TIMESTAMP,
        provider=STRING,
        type=STRING,
        source=struct(type=STRING, reference=STRING),
        paymentMethodId=STRING,
        merchantAccount=STRING,
        legacyExportingSource=STRING,
        installmentDetails=struct(numberOfInstallments=INT),
        amountDetails=AMOUNT,
        items=ITEMS,
        stateTransitions=transitions,
    )


TRANSACTION = _build_transaction_schema(returned=AMOUNT)

TERRITORY = struct(code=STRING, expirationDate=TIMESTAMP)

SUBSCRIPTION = struct(
    globalSubscriptionId=STRING,
    baseSubscriptionId=STRING,
    previousSubscriptionGlobalId=STRING,
    userId=STRING,
    pricePlanId=LONG,
    paymentMethodId=STRING,
    realm=STRING,
    origin=STRING,
    status=STRING,
    startedWithFreeTrial=BOOLEAN,
    inFreeTrial=BOOLEAN,
    subscribedInSite=STRING,
    purchaseTerritory=STRING,
    startDate=TIMESTAMP,
    nextRenewalDate=TIMESTAMP,
    nextRetryDate=TIMESTAMP,
    endDate=TIMESTAMP,
    cancellationDate=TIMESTAMP,
    terminationDate=TIMESTAMP,
    terminationReason=STRING,
    terminationCode=STRING,
    created=TIMESTAMP,
    updated=TIMESTAMP,
    direct=struct(
        paymentProvider=STRING,
        paymentMethodId=STRING,
        subscriptionType=STRING,
        affiliate=STRING,
        affiliateStartDate=TIMESTAMP,
        campaignId=STRING,
        campaignCode=STRING,
        pricePlanChangeDate=TIMESTAMP,
        # The billing service sends the end of the minimum term under both spellings.
        minimunTermEndDate=TIMESTAMP,
        minimumTermEndDate=TIMESTAMP,
        terminationAllowed=BOOLEAN,
        verifiedHomeTerritory=TERRITORY,
        subscriptionInstallment=struct(
            renewalCycleStartDate=TIMESTAMP,
            remainingInstalments=INT,
            instalmentType=STRING,
        ),
    ),
    iap=struct(
        provider=STRING,
        providerUserId=STRING,
        iapSubscriptionId=STRING,
        originalProviderPaymentReference=STRING,
        campaignId=STRING,
        campaignCode=STRING,
        pauseDate=TIMESTAMP,
        pauseCode=STRING,
        pauseReason=STRING,
        verifiedHomeTerritory=TERRITORY,
    ),
    partner=struct(
        partnerId=STRING,
        sku=STRING,
        externalSubscriptionId=STRING,
        externalUserId=STRING,
    ),
)

USER = struct(
    userId=STRING,
    email=STRING,
    anonymous=BOOLEAN,
    testUser=BOOLEAN,
    registeredTimestamp=TIMESTAMP,
    lastLoginTimestamp=TIMESTAMP,
)

MARKER = struct(emptyObject=STRING)

PAYMENT_METHOD = struct(
    id=STRING,
    realm=STRING,
    userId=STRING,
    provider=STRING,
    type=STRING,
    countryCode=STRING,
    providerAgreementReference=STRING,
    providerMerchantAccount=STRING,
    providerUserReference=STRING,
    legacyPaymentMethodId=STRING,
    legacyExportingSource=STRING,
    created=TIMESTAMP,
    cardDetails=struct(
        cardProvider=STRING,
        cardPaymentMethod=STRING,
        cardIssuingBank=STRING,
        fundingSource=STRING,
        cardSummary=STRING,
        cardExpiry=LONG,
    ),
    geoLocation=struct(
        countryIso=STRING,
        subdivisionIso=STRING,
        city=STRING,
        postalCode=STRING,
        isAnonymized=BOOLEAN,
        timeZone=STRING,
    ),
    currentState=struct(
        occurred=TIMESTAMP,
        pending=MARKER,
        valid=MARKER,
        invalid=MARKER,
        expired=MARKER,
        canceled=MARKER,
        deleted=MARKER,
        timedOut=MARKER,
    ),
)

PRICE_PLAN = struct(
    id=LONG,
    productId=STRING,
    realm=STRING,
    marketId=STRING,
    provider=STRING,
    internalName=STRING,
    type=STRING,
    period=STRING,
    currency=STRING,
    retentionOffer=BOOLEAN,
    numberOfInstalments=INT,
    numberOfPeriodsBetweenPayments=INT,
    price=LONG,
    currencyDecimalPoints=INT,
    created=TIMESTAMP,
)

PRODUCT = struct(
    id=STRING,
    name=STRING,
    productType=STRING,
    tierType=STRING,
    bundle=BOOLEAN,
    addOnIds=ArrayType(STRING),
    mainProductIds=ArrayType(STRING),
    bundlingMemberIds=ArrayType(STRING),
    capabilitiesProvided=ArrayType(STRING),
    contractId=STRING,
    fulfillerPartnerId=STRING,
    fulfillerPartnerSku=STRING,
    businessType=STRING,
    businessPlatform=STRING,
    businessBrand=STRING,
    revenueType=STRING,
    businessCase=STRING,
)

CAMPAIGN = struct(
    pricePlanId=LONG,
    name=STRING,
    type=STRING,
    openForAll=BOOLEAN,
    allowMultipleUses=BOOLEAN,
    campaignCodeSummary=struct(
        code=STRING,
        totalRedemptionsMax=INT,
        totalRedemptionsLeft=INT,
        numberOfVouchers=INT,
    ),
)

FAILURE = struct(state=struct(reason=STRING))

ATTEMPT = struct(
    transaction=struct(
        id=STRING,
        invoiceId=STRING,
        created=TIMESTAMP,
        items=ITEMS,
        currentState=struct(occurred=TIMESTAMP),
        stateTransitions=struct_array(occurred=TIMESTAMP),
    ),
    failedRetryably=FAILURE,
    exhaustedRetries=FAILURE,
    failedTerminally=FAILURE,
)

MIGRATION_FEEDS = struct(
    legacyExport=struct(
        legacyUserAccountId=STRING,
        subscription=struct_array(id=STRING, userId=STRING, status=STRING),
    ),
    importState=struct(entityType=STRING, legacyEntityId=STRING, status=STRING),
    userMapping=struct(legacyUserId=STRING, userId=STRING, ignored=BOOLEAN),
    subscriptionMapping=struct(
        legacyUserId=STRING,
        subscriptionIds=struct_array(legacyId=STRING, targetId=STRING),
    ),
)

MESSAGE = struct(message_key=STRING, broker_time=TIMESTAMP)

REGIONAL_MESSAGE = struct(
    MESSAGE,
    source_region=STRING,
    tenant=STRING,
    market=STRING,
    kafka_headers=struct(x_tenant=STRING, x_user_home_market=STRING),
)

RAW_SCHEMAS = {
    "raw_transactions": struct(
        REGIONAL_MESSAGE, record=struct(transaction=TRANSACTION)
    ),
    "raw_catchup_transactions": struct(
        REGIONAL_MESSAGE, broker_offset=LONG, record=struct(transaction=TRANSACTION)
    ),
    "raw_subscriptions": struct(
        REGIONAL_MESSAGE, record=struct(subscription=SUBSCRIPTION)
    ),
    "raw_users": struct(REGIONAL_MESSAGE, record=struct(user=USER)),
    "raw_payment_methods": struct(
        REGIONAL_MESSAGE,
        broker_offset=LONG,
        record=struct(paymentMethod=PAYMENT_METHOD),
    ),
    "raw_price_plans": struct(MESSAGE, record=struct(pricePlan=PRICE_PLAN)),
    "raw_products": struct(MESSAGE, record=struct(product=PRODUCT)),
    "raw_campaigns": struct(MESSAGE, record=struct(campaign=CAMPAIGN)),
    "payment_attempts": struct(
        user_id=STRING, updated_at=TIMESTAMP, unpacked_value=ATTEMPT
    ),
    "migration_records": struct(MESSAGE, record=MIGRATION_FEEDS),
    "store_report_files": struct(
        file_name=STRING, landed_at=TIMESTAMP, csv_text=STRING
    ),
    "fx_payloads": struct(fetched_at=TIMESTAMP, status_code=INT, body=STRING),
    "lookup_keys": struct(list_name=STRING, key_value=STRING),
}

# Spark cannot prune the nested fields of an exploded array. The current event rules use only a
# reversal's gross and tax amounts, so reading with this schema skips 40% of a transition's columns.
_GROSS_AND_TAX = struct(
    amountWithTax=struct(minorAmountInclTax=LONG, taxMinorAmount=LONG)
)
LEAN_TRANSACTIONS = struct(
    REGIONAL_MESSAGE,
    record=struct(transaction=_build_transaction_schema(returned=_GROSS_AND_TAX)),
)
