SELECT unnest([
  'PASSENGER CAR, 2-DOOR', 'PASSENGER CAR, 4-DOOR', 'POLICE CAR/TRUCK', 'SPORT UTILITY VEHICLE',
  'NEV-NEIGHBORHOOD ELECTRIC VEHICLE', 'VAN'
])
