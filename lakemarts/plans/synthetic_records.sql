SELECT 'HEALTHCARE' AS domain, CAST(count(*) AS BIGINT) AS records FROM medicines
UNION ALL SELECT 'BANKING', count(*) FROM loan_details
UNION ALL SELECT 'SOCIAL_MEDIA', count(*) FROM social_posts
UNION ALL SELECT 'HEALTHCARE_BILLING', count(*) FROM hospital_bills
UNION ALL SELECT 'TOTAL', (SELECT count(*) FROM medicines) + (SELECT count(*) FROM loan_details)
                        + (SELECT count(*) FROM social_posts) + (SELECT count(*) FROM hospital_bills)
