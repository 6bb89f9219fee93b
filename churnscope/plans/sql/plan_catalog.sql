SELECT plan_id, plan_name, billing_cycle, price_usd FROM plans
