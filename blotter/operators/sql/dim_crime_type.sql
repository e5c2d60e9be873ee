-- uses: star
SELECT CAST(crime_type_key AS INTEGER) AS crime_type_key, primary_type, description, severity_level, fbi_code, iucr,
    CASE WHEN primary_type LIKE '%Homicide%' OR primary_type LIKE '%Criminal Sexual Assault%' OR primary_type LIKE '%Robbery%'
              OR primary_type LIKE '%Assault%' OR primary_type LIKE '%Battery%' THEN 'Violent'
         WHEN primary_type LIKE '%Burglary%' OR primary_type LIKE '%Theft%' OR primary_type LIKE '%Motor Vehicle Theft%'
              OR primary_type LIKE '%Criminal Damage%' THEN 'Property'
         ELSE 'Other' END AS category
FROM dim_crime_type
