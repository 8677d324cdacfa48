-- The distinct typed lines of the sales reports.
-- uses: report_records
SELECT DISTINCT Report_Date: try_cast(cells['Report_Date'] AS DATE), Order_Ref: cells['Order_Ref'],
    Store_Subscription_ID: cells['Store_Subscription_ID'], Product_Title: cells['Product_Title'],
    Units: try_cast(cells['Units'] AS INT), Customer_Price: try_cast(cells['Customer_Price'] AS DOUBLE),
    Currency__ISO_: cells['Currency__ISO_'], Country_Region: cells['Country_Region'],
    Promo_Code: cells['Promo_Code']
FROM report_records
WHERE file_name GLOB 'sales_*'
