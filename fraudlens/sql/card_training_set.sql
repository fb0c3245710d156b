SELECT card_tx_id, Class, [Time, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount] AS features
FROM card_transactions
WHERE card_tx_id IS NOT NULL AND Class IS NOT NULL AND Time IS NOT NULL AND lower(Time::VARCHAR) NOT LIKE '%nan%' AND V1 IS NOT NULL AND lower(V1::VARCHAR) NOT LIKE '%nan%' AND V2 IS NOT NULL AND lower(V2::VARCHAR) NOT LIKE '%nan%' AND V3 IS NOT NULL AND lower(V3::VARCHAR) NOT LIKE '%nan%' AND V4 IS NOT NULL AND lower(V4::VARCHAR) NOT LIKE '%nan%' AND V5 IS NOT NULL AND lower(V5::VARCHAR) NOT LIKE '%nan%' AND V6 IS NOT NULL AND lower(V6::VARCHAR) NOT LIKE '%nan%' AND V7 IS NOT NULL AND lower(V7::VARCHAR) NOT LIKE '%nan%' AND V8 IS NOT NULL AND lower(V8::VARCHAR) NOT LIKE '%nan%' AND V9 IS NOT NULL AND lower(V9::VARCHAR) NOT LIKE '%nan%' AND V10 IS NOT NULL AND lower(V10::VARCHAR) NOT LIKE '%nan%' AND V11 IS NOT NULL AND lower(V11::VARCHAR) NOT LIKE '%nan%' AND V12 IS NOT NULL AND lower(V12::VARCHAR) NOT LIKE '%nan%' AND V13 IS NOT NULL AND lower(V13::VARCHAR) NOT LIKE '%nan%' AND V14 IS NOT NULL AND lower(V14::VARCHAR) NOT LIKE '%nan%' AND V15 IS NOT NULL AND lower(V15::VARCHAR) NOT LIKE '%nan%' AND V16 IS NOT NULL AND lower(V16::VARCHAR) NOT LIKE '%nan%' AND V17 IS NOT NULL AND lower(V17::VARCHAR) NOT LIKE '%nan%' AND V18 IS NOT NULL AND lower(V18::VARCHAR) NOT LIKE '%nan%' AND V19 IS NOT NULL AND lower(V19::VARCHAR) NOT LIKE '%nan%' AND V20 IS NOT NULL AND lower(V20::VARCHAR) NOT LIKE '%nan%' AND V21 IS NOT NULL AND lower(V21::VARCHAR) NOT LIKE '%nan%' AND V22 IS NOT NULL AND lower(V22::VARCHAR) NOT LIKE '%nan%' AND V23 IS NOT NULL AND lower(V23::VARCHAR) NOT LIKE '%nan%' AND V24 IS NOT NULL AND lower(V24::VARCHAR) NOT LIKE '%nan%' AND V25 IS NOT NULL AND lower(V25::VARCHAR) NOT LIKE '%nan%' AND V26 IS NOT NULL AND lower(V26::VARCHAR) NOT LIKE '%nan%' AND V27 IS NOT NULL AND lower(V27::VARCHAR) NOT LIKE '%nan%' AND V28 IS NOT NULL AND lower(V28::VARCHAR) NOT LIKE '%nan%' AND Amount IS NOT NULL AND lower(Amount::VARCHAR) NOT LIKE '%nan%'
