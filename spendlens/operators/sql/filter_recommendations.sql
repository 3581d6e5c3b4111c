WITH snap AS (SELECT * FROM recommendations WHERE date = (SELECT MAX(date) FROM recommendations)),
parsed AS (
  SELECT *,
         CASE WHEN regexp_matches(last_refresh_timestamp,
                                  '^[A-Za-z]{{3}}\s+[A-Za-z]{{3}}\s+\d{{1,2}}\s+\d{{2}}:\d{{2}}:\d{{2}}\s+UTC\s+\d{{4}}$')
              THEN try_strptime(regexp_replace(last_refresh_timestamp, '\s+', ' ', 'g'), '%a %b %d %H:%M:%S UTC %Y')
         END AS last_refresh
  FROM snap),
latest AS (SELECT * FROM parsed
           QUALIFY ROW_NUMBER() OVER (PARTITION BY recommendation_id ORDER BY last_refresh DESC NULLS LAST) = 1)
SELECT recommendation_id, account_id, action_type, implementation_effort, current_resource_type FROM latest
WHERE action_type IN ('Rightsize', 'Stop', 'Upgrade', 'PurchaseSavingsPlans', 'PurchaseReservedInstances', 'MigrateToGraviton')
  AND implementation_effort IN ('VeryLow', 'Low', 'Medium', 'High', 'VeryHigh')
  AND current_resource_type IN ('Ec2Instance', 'LambdaFunction', 'EbsVolume', 'EcsService', 'Ec2AutoScalingGroup',
                                'Ec2InstanceSavingsPlans', 'ComputeSavingsPlans', 'SageMakerSavingsPlans',
                                'Ec2ReservedInstances', 'RdsReservedInstances', 'OpenSearchReservedInstances',
                                'RedshiftReservedInstances', 'ElastiCacheReservedInstances')
