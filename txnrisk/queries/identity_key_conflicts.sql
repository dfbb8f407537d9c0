-- Identity keys with two or more distinct records, and the columns (sorted) whose values differ among them.
SELECT 'train' AS split, TransactionID, count(*) AS records, list_filter([CASE WHEN count(DISTINCT DeviceInfo) + CASE WHEN count(DeviceInfo) < count(*) THEN 1 ELSE 0 END > 1 THEN 'DeviceInfo' END, CASE WHEN count(DISTINCT DeviceType) + CASE WHEN count(DeviceType) < count(*) THEN 1 ELSE 0 END > 1 THEN 'DeviceType' END, CASE WHEN count(DISTINCT id_01) + CASE WHEN count(id_01) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_01' END, CASE WHEN count(DISTINCT id_02) + CASE WHEN count(id_02) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_02' END, CASE WHEN count(DISTINCT id_03) + CASE WHEN count(id_03) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_03' END, CASE WHEN count(DISTINCT id_04) + CASE WHEN count(id_04) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_04' END, CASE WHEN count(DISTINCT id_05) + CASE WHEN count(id_05) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_05' END, CASE WHEN count(DISTINCT id_06) + CASE WHEN count(id_06) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_06' END, CASE WHEN count(DISTINCT id_07) + CASE WHEN count(id_07) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_07' END, CASE WHEN count(DISTINCT id_08) + CASE WHEN count(id_08) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_08' END, CASE WHEN count(DISTINCT id_09) + CASE WHEN count(id_09) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_09' END, CASE WHEN count(DISTINCT id_10) + CASE WHEN count(id_10) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_10' END, CASE WHEN count(DISTINCT id_11) + CASE WHEN count(id_11) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_11' END, CASE WHEN count(DISTINCT id_12) + CASE WHEN count(id_12) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_12' END, CASE WHEN count(DISTINCT id_13) + CASE WHEN count(id_13) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_13' END, CASE WHEN count(DISTINCT id_14) + CASE WHEN count(id_14) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_14' END, CASE WHEN count(DISTINCT id_15) + CASE WHEN count(id_15) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_15' END, CASE WHEN count(DISTINCT id_16) + CASE WHEN count(id_16) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_16' END, CASE WHEN count(DISTINCT id_17) + CASE WHEN count(id_17) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_17' END, CASE WHEN count(DISTINCT id_18) + CASE WHEN count(id_18) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_18' END, CASE WHEN count(DISTINCT id_19) + CASE WHEN count(id_19) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_19' END, CASE WHEN count(DISTINCT id_20) + CASE WHEN count(id_20) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_20' END, CASE WHEN count(DISTINCT id_21) + CASE WHEN count(id_21) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_21' END, CASE WHEN count(DISTINCT id_22) + CASE WHEN count(id_22) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_22' END, CASE WHEN count(DISTINCT id_23) + CASE WHEN count(id_23) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_23' END, CASE WHEN count(DISTINCT id_24) + CASE WHEN count(id_24) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_24' END, CASE WHEN count(DISTINCT id_25) + CASE WHEN count(id_25) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_25' END, CASE WHEN count(DISTINCT id_26) + CASE WHEN count(id_26) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_26' END, CASE WHEN count(DISTINCT id_27) + CASE WHEN count(id_27) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_27' END, CASE WHEN count(DISTINCT id_28) + CASE WHEN count(id_28) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_28' END, CASE WHEN count(DISTINCT id_29) + CASE WHEN count(id_29) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_29' END, CASE WHEN count(DISTINCT id_30) + CASE WHEN count(id_30) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_30' END, CASE WHEN count(DISTINCT id_31) + CASE WHEN count(id_31) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_31' END, CASE WHEN count(DISTINCT id_32) + CASE WHEN count(id_32) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_32' END, CASE WHEN count(DISTINCT id_33) + CASE WHEN count(id_33) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_33' END, CASE WHEN count(DISTINCT id_34) + CASE WHEN count(id_34) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_34' END, CASE WHEN count(DISTINCT id_35) + CASE WHEN count(id_35) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_35' END, CASE WHEN count(DISTINCT id_36) + CASE WHEN count(id_36) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_36' END, CASE WHEN count(DISTINCT id_37) + CASE WHEN count(id_37) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_37' END, CASE WHEN count(DISTINCT id_38) + CASE WHEN count(id_38) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_38' END], lambda x: x IS NOT NULL) AS differing_columns FROM (SELECT DISTINCT * FROM train_identity WHERE TransactionID IS NOT NULL) GROUP BY TransactionID HAVING count(*) > 1
UNION ALL
SELECT 'test' AS split, TransactionID, count(*) AS records, list_filter([CASE WHEN count(DISTINCT DeviceInfo) + CASE WHEN count(DeviceInfo) < count(*) THEN 1 ELSE 0 END > 1 THEN 'DeviceInfo' END, CASE WHEN count(DISTINCT DeviceType) + CASE WHEN count(DeviceType) < count(*) THEN 1 ELSE 0 END > 1 THEN 'DeviceType' END, CASE WHEN count(DISTINCT id_01) + CASE WHEN count(id_01) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_01' END, CASE WHEN count(DISTINCT id_02) + CASE WHEN count(id_02) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_02' END, CASE WHEN count(DISTINCT id_03) + CASE WHEN count(id_03) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_03' END, CASE WHEN count(DISTINCT id_04) + CASE WHEN count(id_04) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_04' END, CASE WHEN count(DISTINCT id_05) + CASE WHEN count(id_05) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_05' END, CASE WHEN count(DISTINCT id_06) + CASE WHEN count(id_06) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_06' END, CASE WHEN count(DISTINCT id_07) + CASE WHEN count(id_07) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_07' END, CASE WHEN count(DISTINCT id_08) + CASE WHEN count(id_08) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_08' END, CASE WHEN count(DISTINCT id_09) + CASE WHEN count(id_09) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_09' END, CASE WHEN count(DISTINCT id_10) + CASE WHEN count(id_10) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_10' END, CASE WHEN count(DISTINCT id_11) + CASE WHEN count(id_11) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_11' END, CASE WHEN count(DISTINCT id_12) + CASE WHEN count(id_12) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_12' END, CASE WHEN count(DISTINCT id_13) + CASE WHEN count(id_13) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_13' END, CASE WHEN count(DISTINCT id_14) + CASE WHEN count(id_14) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_14' END, CASE WHEN count(DISTINCT id_15) + CASE WHEN count(id_15) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_15' END, CASE WHEN count(DISTINCT id_16) + CASE WHEN count(id_16) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_16' END, CASE WHEN count(DISTINCT id_17) + CASE WHEN count(id_17) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_17' END, CASE WHEN count(DISTINCT id_18) + CASE WHEN count(id_18) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_18' END, CASE WHEN count(DISTINCT id_19) + CASE WHEN count(id_19) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_19' END, CASE WHEN count(DISTINCT id_20) + CASE WHEN count(id_20) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_20' END, CASE WHEN count(DISTINCT id_21) + CASE WHEN count(id_21) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_21' END, CASE WHEN count(DISTINCT id_22) + CASE WHEN count(id_22) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_22' END, CASE WHEN count(DISTINCT id_23) + CASE WHEN count(id_23) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_23' END, CASE WHEN count(DISTINCT id_24) + CASE WHEN count(id_24) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_24' END, CASE WHEN count(DISTINCT id_25) + CASE WHEN count(id_25) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_25' END, CASE WHEN count(DISTINCT id_26) + CASE WHEN count(id_26) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_26' END, CASE WHEN count(DISTINCT id_27) + CASE WHEN count(id_27) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_27' END, CASE WHEN count(DISTINCT id_28) + CASE WHEN count(id_28) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_28' END, CASE WHEN count(DISTINCT id_29) + CASE WHEN count(id_29) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_29' END, CASE WHEN count(DISTINCT id_30) + CASE WHEN count(id_30) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_30' END, CASE WHEN count(DISTINCT id_31) + CASE WHEN count(id_31) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_31' END, CASE WHEN count(DISTINCT id_32) + CASE WHEN count(id_32) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_32' END, CASE WHEN count(DISTINCT id_33) + CASE WHEN count(id_33) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_33' END, CASE WHEN count(DISTINCT id_34) + CASE WHEN count(id_34) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_34' END, CASE WHEN count(DISTINCT id_35) + CASE WHEN count(id_35) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_35' END, CASE WHEN count(DISTINCT id_36) + CASE WHEN count(id_36) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_36' END, CASE WHEN count(DISTINCT id_37) + CASE WHEN count(id_37) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_37' END, CASE WHEN count(DISTINCT id_38) + CASE WHEN count(id_38) < count(*) THEN 1 ELSE 0 END > 1 THEN 'id_38' END], lambda x: x IS NOT NULL) AS differing_columns FROM (SELECT DISTINCT * FROM test_identity WHERE TransactionID IS NOT NULL) GROUP BY TransactionID HAVING count(*) > 1
